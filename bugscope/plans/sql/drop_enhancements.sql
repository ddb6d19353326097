-- needs: final
SELECT id, severity_init, severity_final FROM final
WHERE severity_init IS DISTINCT FROM 'enhancement'
