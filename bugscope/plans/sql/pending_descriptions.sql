SELECT DISTINCT id FROM reports r
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM descriptions d WHERE d.id = r.id)
ORDER BY id
