-- needs: parse_first_comment, pending_descriptions
SELECT id, when_created, descr FROM (
    SELECT p.id, p.when_created, p.descr,
           row_number() OVER (PARTITION BY p.id ORDER BY a.fetched_at DESC, p.request_id DESC) AS rn
    FROM parse_first_comment p JOIN api_responses a USING (request_id)
    WHERE p.reason IS NULL AND p.id IN (SELECT id FROM pending_descriptions))
WHERE rn = 1
