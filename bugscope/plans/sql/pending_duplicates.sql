-- needs: final
SELECT id FROM final f
WHERE resolution_final = 'duplicate' AND NOT EXISTS (SELECT 1 FROM dupe_links l WHERE l.id = f.id)
ORDER BY id
