-- needs: final, profiled, durations
SELECT id, duration_days FROM durations
