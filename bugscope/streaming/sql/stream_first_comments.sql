-- needs: parse_first_comment
-- Per report, the first comment of the good response fetched last (then the largest request id).
SELECT id, when_created, descr FROM (
  SELECT p.id, p.when_created, p.descr,
         row_number() OVER (PARTITION BY p.id ORDER BY a.fetched_at DESC, p.request_id DESC) AS rn
  FROM parse_first_comment p JOIN api_responses a ON a.request_id = p.request_id
  WHERE p.reason IS NULL
) WHERE rn = 1
