-- needs: final, model_input
WITH frequent AS (SELECT component_init FROM model_input GROUP BY component_init HAVING count(*) > 100)
SELECT m.id, CASE WHEN f.component_init IS NOT NULL THEN m.component_init ELSE 'unimportant' END AS component_init
FROM model_input m LEFT JOIN frequent f ON f.component_init = m.component_init
