-- needs: final, model_input, severity_labeled
SELECT *, CAST(('0x' || substr(md5('42/' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.25 AS test FROM severity_labeled
