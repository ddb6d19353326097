-- needs: final
SELECT id,
       CASE WHEN priority_init = '--' THEN '' ELSE priority_init END AS priority_init,
       CASE WHEN priority_final = '--' THEN '' ELSE priority_final END AS priority_final
FROM final
