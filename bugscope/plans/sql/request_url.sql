-- needs: final, pending_descriptions, pending_duplicates
SELECT id, 'comments' AS kind, 'https://tracker.example.org/rest/bug/' || CAST(id AS VARCHAR) || '/comment' AS url
FROM pending_descriptions
UNION ALL
SELECT id, 'dupe_of' AS kind, 'https://tracker.example.org/rest/bug/' || CAST(id AS VARCHAR) || '?include_fields=dupe_of' AS url
FROM pending_duplicates
