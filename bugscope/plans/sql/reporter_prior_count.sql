-- needs: ingest_reports, base_reports
SELECT b.id,
       (SELECT count(*) FROM base_reports b2 WHERE b2.reporter = b.reporter AND b2.opening < b.opening) AS reporter_bug_cnt
FROM base_reports b
