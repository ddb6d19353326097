-- needs: final
-- Profiled set: enhancements (by initial severity) dropped, '--' priority read as ''.
SELECT * REPLACE (
    CASE WHEN priority_init = '--' THEN '' ELSE priority_init END AS priority_init,
    CASE WHEN priority_final = '--' THEN '' ELSE priority_final END AS priority_final)
FROM final
WHERE severity_init IS DISTINCT FROM 'enhancement'
