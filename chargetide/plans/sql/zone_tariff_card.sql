-- uses: zone_hourly_load
WITH slots AS (
    SELECT network_id, zone_id, hour(hour_start)::INT AS hour_of_day, (isodow(hour_start) - 1)::INT AS day_of_week,
        round(avg(utilization), 9) AS u, sum(total_volume) AS volume, if(volume > 0, volume, 1) AS v
    FROM zone_hourly_load WHERE utilization IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT network_id, zone_id, hour_of_day, day_of_week, u AS mean_utilization, volume AS total_volume,
    CASE WHEN u > 0.48 THEN 'surge' WHEN u < 0.36 THEN 'discount' ELSE 'neutral' END AS regime,
    least(22, greatest(10,
        CASE regime WHEN 'surge' THEN 15 * (1 + 4 * (u - 0.48)) WHEN 'discount' THEN 15 - 4 * (0.36 - u)
        ELSE 15 * (1 + 0.1 * (u - 0.36) / 0.12) END)) AS p_new,
    -0.25 * (p_new - 15) / 15 AS demand_shift, 135 * v AS revenue_baseline,
    p_new * 9 * v * (1 + demand_shift) AS revenue_new,
    round(100 * (revenue_new / revenue_baseline - 1), 9) AS revenue_gain_pct
FROM slots
