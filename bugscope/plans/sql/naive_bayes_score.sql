-- needs: final, model_input, severity_labeled, severity_split, english_stop_words, severity_desc_ngrams, text_vocabulary, tfidf, naive_bayes_fit
WITH test AS (SELECT DISTINCT id FROM severity_split WHERE test),
classes AS (SELECT DISTINCT label, log_prior FROM naive_bayes_fit),
contrib AS (
    SELECT w.id, m.label, sum(w.weight * m.log_theta) AS s
    FROM tfidf w JOIN naive_bayes_fit m USING (term) WHERE w.id IN (SELECT id FROM test)
    GROUP BY w.id, m.label
),
scores AS (
    SELECT t.id, c.label, c.log_prior + coalesce(x.s, 0.0) AS score
    FROM test t CROSS JOIN classes c LEFT JOIN contrib x ON x.id = t.id AND x.label = c.label
),
ranked AS (
    SELECT *, max(score) OVER (PARTITION BY id) AS m,
           row_number() OVER (PARTITION BY id ORDER BY score DESC, label ASC) AS rn
    FROM scores
)
SELECT id, label, exp(score - m) / sum(exp(score - m)) OVER (PARTITION BY id) AS probability, rn = 1 AS predicted
FROM ranked
