-- needs: final, model_input
SELECT id, reporter_bug_cnt,
       CAST(CASE WHEN coalesce(assigned_to_init, '') = '' THEN 0 ELSE 1 END AS INTEGER) AS assigned_to_init_bool,
       CAST(coalesce(length(cc_init) - length(replace(cc_init, '@', '')), 0) AS INTEGER) AS cc_init_cnt,
       CAST(coalesce(len(regexp_extract_all(short_desc_init, '[^\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+')), 0) AS INTEGER) AS short_desc_init_wordcnt,
       CAST(coalesce(len(regexp_extract_all(desc_init, '[^\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+')), 0) AS INTEGER) AS desc_init_wordcnt,
       CAST(coalesce(product_init NOT IN ('core', 'firefox', 'thunderbird', 'bugzilla', 'browser', 'webtools', 'psm'), true) AS INTEGER) AS product_init_other,
       CAST(coalesce(product_init = 'core', false) AS INTEGER) AS product_init_core,
       CAST(coalesce(product_init = 'firefox', false) AS INTEGER) AS product_init_firefox,
       CAST(coalesce(product_init = 'thunderbird', false) AS INTEGER) AS product_init_thunderbird,
       CAST(coalesce(product_init = 'bugzilla', false) AS INTEGER) AS product_init_bugzilla,
       CAST(coalesce(product_init = 'browser', false) AS INTEGER) AS product_init_browser,
       CAST(coalesce(product_init = 'webtools', false) AS INTEGER) AS product_init_webtools,
       CAST(coalesce(product_init = 'psm', false) AS INTEGER) AS product_init_psm,
       CAST(coalesce(version_init NOT IN ('trunk', 'unspecified', 'other branch', '2.0 branch', '1.0 branch'), true) AS INTEGER) AS version_init_other,
       CAST(coalesce(version_init = 'trunk', false) AS INTEGER) AS version_init_trunk,
       CAST(coalesce(version_init = 'unspecified', false) AS INTEGER) AS version_init_unspecified,
       CAST(coalesce(version_init = 'other branch', false) AS INTEGER) AS version_init_other_branch,
       CAST(coalesce(version_init = '2.0 branch', false) AS INTEGER) AS version_init_2_0_branch,
       CAST(coalesce(version_init = '1.0 branch', false) AS INTEGER) AS version_init_1_0_branch,
       component_init, op_sys_init, short_desc_init, desc_init
FROM model_input
