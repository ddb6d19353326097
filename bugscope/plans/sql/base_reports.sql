-- needs: ingest_reports
SELECT r.id, r.opening, r.reporter, r.current_status, r.current_resolution
FROM ingest_reports r
WHERE r.current_status IN ('RESOLVED', 'VERIFIED', 'CLOSED')
  AND EXISTS (SELECT 1 FROM descriptions d
              WHERE d.id = r.id AND d.when_created < r.opening + INTERVAL 10 MINUTE)
