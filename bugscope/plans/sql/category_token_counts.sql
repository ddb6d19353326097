-- needs: final, model_input, collapse_rare
WITH rows AS (
    SELECT c.id, c.component_init, m.op_sys_init FROM collapse_rare c JOIN model_input m USING (id)
),
toks AS (
    SELECT id, 'component' AS field, unnest(regexp_extract_all(lower(component_init), '[\p{L}\p{N}_]{2,}')) AS token FROM rows
    UNION ALL
    SELECT id, 'op_sys' AS field, unnest(regexp_extract_all(lower(op_sys_init), '[\p{L}\p{N}_]{2,}')) AS token FROM rows
)
SELECT id, field, token, CAST(count(*) AS INTEGER) AS n FROM toks GROUP BY id, field, token
