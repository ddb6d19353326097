-- needs: final, model_input, severity_labeled, severity_split
WITH t AS (SELECT DISTINCT id FROM severity_split WHERE NOT test),
n AS (SELECT count(*) AS n FROM t),
r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx FROM t)
SELECT r.id,
       CAST(CASE WHEN r.idx < (n.n % 5) * (n.n // 5 + 1) THEN r.idx // (n.n // 5 + 1)
                 ELSE (n.n % 5) + (r.idx - (n.n % 5) * (n.n // 5 + 1)) // greatest(n.n // 5, 1) END AS INTEGER) AS fold
FROM r, n
