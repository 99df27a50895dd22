-- uses: hourly_utilization
WITH hours AS (
    SELECT now.*, hour(now.hour_start)::INT AS hour_of_day, abs(now.utilization - earlier.utilization) AS change
    FROM hourly_utilization now
    LEFT JOIN hourly_utilization earlier
        ON now.network_id = earlier.network_id AND now.hour_start = earlier.hour_start + INTERVAL 1 HOUR
    WHERE now.utilization IS NOT NULL
), periods AS (
    SELECT network_id, hour_of_day, CASE WHEN usual >= round(quantile_cont(usual, 0.75) OVER network, 9) THEN 'peak'
        WHEN usual <= round(quantile_cont(usual, 0.25) OVER network, 9) THEN 'off_peak'
            ELSE 'shoulder' END AS day_period
    FROM (SELECT network_id, hour_of_day, round(avg(utilization), 6) AS usual FROM hours GROUP BY ALL)
    WINDOW network AS (PARTITION BY network_id)
)
SELECT network_id, day_period, list_sort(list(DISTINCT hour_of_day)) AS hours_of_day, count(*) AS hours_used,
    avg(utilization) AS utilization_mean, stddev_samp(utilization) AS utilization_std, avg(change) AS mean_hourly_change
FROM hours JOIN periods USING (network_id, hour_of_day) GROUP BY ALL
