-- Per (report, attribute): rows with a time, the latest time, and the greatest
-- normalised value among the rows at that time.
WITH c AS (
  SELECT id, attr, when_created, coalesce(lower(trim(what, ' ')), '') AS v
  FROM changes WHERE when_created IS NOT NULL
), m AS (
  SELECT id, attr, count(*) AS n, max(when_created) AS last_when FROM c GROUP BY id, attr
)
SELECT m.id, m.attr, m.n, m.last_when, max(c.v) AS value
FROM m JOIN c ON c.id = m.id AND c.attr = m.attr AND c.when_created = m.last_when
GROUP BY m.id, m.attr, m.n, m.last_when
