-- uses: analytical_base
WITH quartiles AS (
    SELECT network_id, round(quantile_cont(mean_utilization, 0.25)::DECIMAL(38, 9), 2)::DOUBLE AS low,
        round(quantile_cont(mean_utilization, 0.75)::DECIMAL(38, 9), 2)::DOUBLE AS high,
        low > 0 AND low < high AS calibrated,
        if(calibrated, low, 0.36) AS td, if(calibrated, high, 0.48) AS ts
    FROM analytical_base GROUP BY network_id
)
SELECT network_id, hour_of_day, day_of_week, mean_utilization, td AS discount_threshold, ts AS surge_threshold,
    calibrated,
    CASE WHEN u > ts THEN 'surge' WHEN u < td THEN 'discount' ELSE 'neutral' END AS regime,
    least(22, greatest(10, CASE regime WHEN 'surge' THEN 15 * (1 + 4 * (u - ts)) WHEN 'discount' THEN 15 - 4 * (td - u)
        ELSE 15 * (1 + 0.1 * (u - td) / (ts - td)) END)) AS p_new
FROM (SELECT *, mean_utilization AS u FROM analytical_base) JOIN quartiles USING (network_id) WHERE u IS NOT NULL
