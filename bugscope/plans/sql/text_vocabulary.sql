-- needs: final, model_input, severity_labeled, severity_split, english_stop_words, severity_desc_ngrams
WITH train AS (SELECT id FROM severity_split WHERE NOT test),
stats AS (
    SELECT term, CAST(sum(n) AS BIGINT) AS tf, count(*) AS df
    FROM severity_desc_ngrams WHERE id IN (SELECT id FROM train) GROUP BY term
),
top AS (SELECT * FROM stats ORDER BY tf DESC, term ASC LIMIT 30000)
SELECT term, tf, df, ln((1.0 + (SELECT count(*) FROM train)) / (1.0 + df)) + 1.0 AS idf FROM top
