-- uses: adaptive_tariffs
SELECT network_id, step, regime, p_new, epsilon, alpha, beta, revenue_gain_pct, revenue_gain_pct >= 0 AS is_gain,
    100 * u_pred AS u_pred_pct, 15 * sum(revenue_new) OVER run / sum(revenue_baseline) OVER run AS efficiency_to_date
FROM adaptive_tariffs WINDOW run AS (PARTITION BY network_id ORDER BY step)
