SELECT request_id, id,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.bugs[0].dupe_of') AS BIGINT) END AS duplicate_of_id,
       ok
FROM (
    SELECT *,
           coalesce(CASE WHEN json_valid(body) AND json_type(body, '$.bugs') = 'ARRAY'
                              AND json_array_length(body, '$.bugs') > 0
                         THEN json_type(body, '$.bugs[0]') = 'OBJECT' AND json_exists(body, '$.bugs[0].dupe_of') END,
                    false) AS ok
    FROM api_responses WHERE kind = 'dupe_of')
