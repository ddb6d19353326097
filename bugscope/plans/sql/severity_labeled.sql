-- needs: final, model_input
SELECT id, reporter_bug_cnt, assigned_to_init, cc_init, product_init, version_init, component_init, op_sys_init, desc_init, short_desc_init, severity_final FROM model_input WHERE severity_final NOT IN ('normal', 'enhancement')
