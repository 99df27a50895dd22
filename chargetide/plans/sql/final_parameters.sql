-- uses: adaptive_tariffs
SELECT network_id, step AS last_step, epsilon, alpha, beta
FROM adaptive_tariffs QUALIFY step = max(step) OVER (PARTITION BY network_id)
