-- needs: final, parse_duplicate_link, pending_duplicates
SELECT id, duplicate_of_id FROM (
    SELECT p.id, p.duplicate_of_id,
           row_number() OVER (PARTITION BY p.id ORDER BY a.fetched_at DESC, p.request_id DESC) AS rn
    FROM parse_duplicate_link p JOIN api_responses a USING (request_id)
    WHERE p.ok AND p.id IN (SELECT id FROM pending_duplicates))
WHERE rn = 1
