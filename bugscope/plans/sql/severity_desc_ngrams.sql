-- needs: final, model_input, severity_labeled, english_stop_words
WITH stop_list AS (SELECT list(word) AS words FROM english_stop_words),
t AS (
    SELECT id, list_filter(regexp_extract_all(lower(desc_init), '[\p{L}\p{N}_]{2,}'), lambda x: NOT list_contains(s.words, x)) AS toks
    FROM severity_labeled, stop_list s
    WHERE desc_init IS NOT NULL
),
g AS (
    SELECT id, array_to_string(toks[i:i + 0], ' ') AS term
    FROM (SELECT id, toks, unnest(generate_series(1, len(toks) - 0)) AS i FROM t WHERE len(toks) >= 1)
    UNION ALL
    SELECT id, array_to_string(toks[i:i + 1], ' ') AS term
    FROM (SELECT id, toks, unnest(generate_series(1, len(toks) - 1)) AS i FROM t WHERE len(toks) >= 2)
    UNION ALL
    SELECT id, array_to_string(toks[i:i + 2], ' ') AS term
    FROM (SELECT id, toks, unnest(generate_series(1, len(toks) - 2)) AS i FROM t WHERE len(toks) >= 3)
)
SELECT id, term, CAST(count(*) AS INTEGER) AS n FROM g GROUP BY id, term
