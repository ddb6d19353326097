-- needs: final, model_input, severity_labeled, severity_split, english_stop_words, severity_desc_ngrams, text_vocabulary, tfidf
-- Description model: alpha 1e-9, fitted on the training share.
WITH train AS (SELECT id, severity_final AS label FROM severity_split WHERE NOT test),
classes AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
sums AS (
    SELECT t.label, w.term, sum(w.weight) AS s FROM tfidf w JOIN train t USING (id) GROUP BY t.label, w.term
),
cells AS (
    SELECT c.label, v.term, coalesce(s.s, 0.0) AS s
    FROM classes c CROSS JOIN text_vocabulary v LEFT JOIN sums s ON s.label = c.label AND s.term = v.term
),
per_class AS (SELECT label, sum(s) AS s_c FROM cells GROUP BY label)
SELECT cells.label, cells.term,
       ln(CAST(classes.n_c AS DOUBLE) / (SELECT count(*) FROM train)) AS log_prior,
       ln((cells.s + 1e-9) / (per_class.s_c + 1e-9 * (SELECT count(*) FROM text_vocabulary))) AS log_theta
FROM cells JOIN per_class USING (label) JOIN classes USING (label)
