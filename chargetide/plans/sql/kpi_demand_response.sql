-- uses: adaptive_tariffs, analytical_base
SELECT network_id, avg(mean_utilization) AS utilization_before,
    avg(least(greatest(mean_utilization * (1 + s), 0), 1)) AS utilization_after,
    100 * (utilization_after - utilization_before) / nullif(utilization_before, 0) AS utilization_change_pct,
    avg(100 * abs(s)) AS customer_response_rate, sum(abs(s) * sessions_count) AS sessions_shifted_total
FROM (SELECT *, 0.25 * (15 - p_new) / 15 AS s FROM adaptive_tariffs) JOIN analytical_base USING (network_id, time_step)
GROUP BY network_id
