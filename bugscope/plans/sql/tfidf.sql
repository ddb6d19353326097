-- needs: final, model_input, severity_labeled, severity_split, english_stop_words, severity_desc_ngrams, text_ngrams, text_vocabulary
WITH raw AS (
    SELECT g.id, g.term, g.n * v.idf AS w FROM text_ngrams g JOIN text_vocabulary v USING (term)
)
SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw
