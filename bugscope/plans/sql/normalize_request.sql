-- New reports in model-input shape: lower case, spaces trimmed, NULL as '';
-- an empty version becomes 'trunk'; every prior report count is 7.
SELECT id, opening, CAST(7 AS BIGINT) AS reporter_bug_cnt,
       coalesce(lower(trim(assignee, ' ')), '') AS assigned_to_init,
       coalesce(lower(trim(cc, ' ')), '') AS cc_init,
       coalesce(lower(trim(product, ' ')), '') AS product_init,
       CASE WHEN coalesce(lower(trim(version, ' ')), '') = '' THEN 'trunk' ELSE lower(trim(version, ' ')) END AS version_init,
       coalesce(lower(trim(component, ' ')), '') AS component_init,
       coalesce(lower(trim(op_sys, ' ')), '') AS op_sys_init,
       coalesce(lower(trim(descr, ' ')), '') AS desc_init,
       coalesce(lower(trim(short_desc, ' ')), '') AS short_desc_init
FROM new_reports
