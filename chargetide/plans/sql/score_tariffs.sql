-- uses: pricing_steps, tariff_decisions
SELECT network_id, step, time_step, s.u_pred, u_actual, regime, p_new,
    CASE regime WHEN 'surge' THEN greatest(free_shift, -0.3) WHEN 'discount' THEN least(free_shift, 0.4)
        ELSE least(greatest(free_shift, -0.25), 0.25) END AS demand_shift,
    15 * 9 * demand_volume AS revenue_baseline,
    p_new * 9 * demand_volume * greatest(0.01, 1 + demand_shift) AS revenue_new,
    round(100 * (revenue_new / revenue_baseline - 1), 9) AS revenue_gain_pct,
    least(greatest(u_actual + 0.1 * demand_shift, 0), 1) AS utilization_new,
    100 * (utilization_new - u_actual) AS utilization_component,
    least(100, 100 * (q_actual - baseline_queue) / greatest(baseline_queue, 0.1)) AS congestion_component,
    0.33 * revenue_gain_pct + 0.33 * utilization_component - 0.34 * congestion_component AS reward,
    revenue_new / (9 * demand_volume) AS pricing_efficiency
FROM pricing_steps s
JOIN (SELECT *, -epsilon * (p_new - 15) / 15 AS free_shift
    FROM tariff_decisions) USING (network_id, hour_of_day, day_of_week)
