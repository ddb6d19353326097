-- needs: final
-- Distinct links whose original was open when the duplicate was filed, both in 'firefox'.
SELECT d.id, o.id AS duplicate_of_id,
       d.short_desc_init, d.desc_init, d.product_init, d.component_init, d.reporter, d.op_sys_init,
       o.short_desc_init AS dof_short_desc_init, o.desc_init AS dof_desc_init, o.product_init AS dof_product_init,
       o.component_init AS dof_component_init, o.reporter AS dof_reporter, o.op_sys_init AS dof_op_sys_init
FROM (SELECT DISTINCT id, duplicate_of_id FROM dupe_links WHERE duplicate_of_id IS NOT NULL) l
JOIN final d ON d.id = l.id
JOIN final o ON o.id = l.duplicate_of_id
WHERE o.opening < d.opening AND d.opening < o.closing
  AND d.product_init = o.product_init AND d.product_init = 'firefox'
