-- uses: hourly_utilization, latest_outlooks
WITH pairs AS (
    SELECT h.network_id, hour_start::DATE AS usage_date, u_pred, round(utilization, 9) AS u, u_pred - u AS e
    FROM hourly_utilization h
    JOIN latest_outlooks o
        ON h.network_id = o.network_id AND hour(hour_start) = hour_of_day AND isodow(hour_start) - 1 = day_of_week
    WHERE utilization IS NOT NULL
)
SELECT network_id, usage_date, count(*) AS hours_used, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    count(*) FILTER ((u_pred > 0.48) <> (u > 0.48) OR (u_pred < 0.36) <> (u < 0.36)) AS regime_misses
FROM pairs GROUP BY ALL
