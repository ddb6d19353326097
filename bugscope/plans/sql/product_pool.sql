-- needs: final
-- Final-table reports filed under product 'firefox' with the pair attributes.
SELECT id, short_desc_init, desc_init, product_init, component_init, reporter, op_sys_init, opening, closing
FROM final WHERE product_init = 'firefox'
