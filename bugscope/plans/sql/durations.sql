-- needs: final, profiled
-- Whole days from opening to closing, floored.
SELECT id,
       CAST(floor(CAST(date_diff('microsecond', opening, closing) AS DOUBLE) / 86400000000) AS DOUBLE) AS duration_days
FROM profiled
