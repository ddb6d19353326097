-- needs: final, model_input
-- Test side: first 32 bits of md5('42/<id>') as a fraction below 0.25.
SELECT DISTINCT id, CAST(('0x' || substr(md5('42/' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.25 AS test FROM model_input WHERE id IS NOT NULL
