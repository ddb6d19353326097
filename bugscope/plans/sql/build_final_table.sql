-- needs: final
SELECT * FROM final
