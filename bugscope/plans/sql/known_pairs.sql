-- Known links in both directions, each ordered pair once.
SELECT id AS a, duplicate_of_id AS b FROM dupe_links WHERE duplicate_of_id IS NOT NULL
UNION
SELECT duplicate_of_id AS a, id AS b FROM dupe_links WHERE duplicate_of_id IS NOT NULL
