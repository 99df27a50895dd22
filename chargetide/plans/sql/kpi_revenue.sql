-- uses: adaptive_tariffs, analytical_base
SELECT network_id, sum(15 * 9 * total_volume) AS old_revenue, sum(p_new * 9 * total_volume) AS new_revenue,
    if(old_revenue > 0, 100 * (new_revenue - old_revenue) / old_revenue, 0) AS revenue_gain_pct,
    15::DOUBLE AS pricing_efficiency_baseline,
    if(sum(9 * total_volume) > 0, new_revenue / sum(9 * total_volume), 0) AS pricing_efficiency_dynamic,
    100 * (pricing_efficiency_dynamic - 15) / 15 AS pricing_efficiency_improvement_pct
FROM adaptive_tariffs JOIN analytical_base USING (network_id, time_step) GROUP BY network_id
