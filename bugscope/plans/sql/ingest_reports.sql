-- One row per non-NULL id: earliest opening, then smallest status, resolution, reporter (NULLs last).
SELECT id, opening, reporter, current_status, current_resolution
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY opening ASC NULLS LAST, current_status ASC NULLS LAST,
                 current_resolution ASC NULLS LAST, reporter ASC NULLS LAST) AS rn
    FROM reports WHERE id IS NOT NULL)
WHERE rn = 1
