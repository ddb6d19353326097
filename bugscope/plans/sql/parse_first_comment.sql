-- One row per 'comments' request: first comment (time shifted back 9 hours) or a reason.
WITH r AS (
    SELECT request_id, id, body, json_valid(body) AS valid
    FROM api_responses WHERE kind = 'comments'
),
p AS (
    SELECT request_id, id, valid,
           CASE WHEN valid THEN json_extract(body, '$.bugs') END AS bugs,
           CASE WHEN valid THEN json_extract(body, '$.bugs."' || CAST(id AS VARCHAR) || '"') END AS entry
    FROM r
),
q AS (
    SELECT *,
           CASE WHEN entry IS NOT NULL AND json_type(entry) = 'OBJECT' THEN json_extract(entry, '$.comments') END AS comments,
           CASE WHEN bugs IS NOT NULL AND json_type(bugs) = 'OBJECT' THEN len(json_keys(bugs)) ELSE 0 END AS n_bugs
    FROM p
),
c AS (
    SELECT *,
           CASE WHEN comments IS NOT NULL AND json_type(comments) = 'ARRAY' THEN json_array_length(comments) ELSE 0 END AS n_comments
    FROM q
),
t AS (
    SELECT *,
           CASE WHEN n_comments > 0 THEN json_extract_string(comments, '$[0].creation_time') END AS ts,
           CASE WHEN n_comments > 0 THEN json_extract_string(comments, '$[0].raw_text') END AS raw_text
    FROM c
),
u AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z')
                THEN try_strptime(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8), '%Y-%m-%d %H:%M:%S') END AS created
    FROM t
),
v AS (
    SELECT *,
           CASE WHEN NOT valid THEN 'not_json'
                WHEN (entry IS NULL OR json_type(entry) = 'NULL') AND n_bugs > 0 THEN 'wrong_id'
                WHEN n_comments <= 0 THEN 'no_comments'
                WHEN created IS NULL THEN 'bad_time' END AS reason
    FROM u
)
SELECT request_id, id,
       CASE WHEN reason IS NULL THEN CAST(created - INTERVAL 9 HOUR AS TIMESTAMP) END AS when_created,
       CASE WHEN reason IS NULL THEN raw_text END AS descr,
       reason
FROM v
