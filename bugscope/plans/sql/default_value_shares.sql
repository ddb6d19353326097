-- needs: final
WITH u AS (
    SELECT * REPLACE (
        CASE WHEN priority_init = '--' THEN '' ELSE priority_init END AS priority_init,
        CASE WHEN priority_final = '--' THEN '' ELSE priority_final END AS priority_final)
    FROM final)
SELECT count(*) AS n,
       avg(CASE WHEN severity_init = 'normal' THEN 1.0 ELSE 0.0 END) AS severity_default,
       avg(CASE WHEN severity_init <> severity_final THEN 1.0 ELSE 0.0 END) AS severity_changed,
       avg(CASE WHEN priority_init = '' THEN 1.0 ELSE 0.0 END) AS priority_empty,
       avg(CASE WHEN priority_init = '' AND priority_final <> '' THEN 1.0 ELSE 0.0 END) AS priority_filled_later,
       avg(CASE WHEN version_init <> version_final THEN 1.0 ELSE 0.0 END) AS version_changed,
       avg(CASE WHEN product_init <> product_final THEN 1.0 ELSE 0.0 END) AS product_changed,
       avg(CASE WHEN component_init <> component_final THEN 1.0 ELSE 0.0 END) AS component_changed,
       avg(CAST(assigned_to_cnt AS DOUBLE)) AS assignee_updates,
       avg(CASE WHEN resolution_final = 'duplicate' THEN 1.0 ELSE 0.0 END) AS duplicate_share
FROM u
