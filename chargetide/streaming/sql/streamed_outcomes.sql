-- uses: adaptive_tariffs
SELECT network_id, step, time_step, epsilon, alpha, beta, regime, p_new, revenue_gain_pct, reward, converged
FROM adaptive_tariffs
