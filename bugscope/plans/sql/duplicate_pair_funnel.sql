-- needs: final
-- Links left after each successive condition of the positive-pair selection.
WITH l AS (
  SELECT l.id, l.duplicate_of_id, d.product_init AS dp, o.product_init AS op, d.opening AS d_open,
         o.opening AS o_open, o.closing AS o_close, d.id IS NOT NULL AS has_d, o.id IS NOT NULL AS has_o
  FROM (SELECT DISTINCT id, duplicate_of_id FROM dupe_links) l
  LEFT JOIN final d ON d.id = l.id
  LEFT JOIN final o ON o.id = l.duplicate_of_id
), f AS (
  SELECT *, (duplicate_of_id IS NOT NULL AND has_d AND has_o) AS k,
         coalesce(o_open < d_open AND d_open < o_close, false) AS op_ok,
         coalesce(dp = op, false) AS same
  FROM l
)
SELECT * FROM (VALUES
  (1, 'all_links', (SELECT count(*) FROM f)),
  (2, 'target_known', (SELECT count(*) FROM f WHERE k)),
  (3, 'original_open', (SELECT count(*) FROM f WHERE k AND op_ok)),
  (4, 'same_product', (SELECT count(*) FROM f WHERE k AND op_ok AND same)),
  (5, 'in_product', (SELECT count(*) FROM f WHERE k AND op_ok AND same AND dp = 'firefox'))
) t(step, name, n)
