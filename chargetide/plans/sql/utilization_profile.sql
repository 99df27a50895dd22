-- uses: hourly_utilization
SELECT network_id, hour(hour_start)::INT AS hour_of_day, (isodow(hour_start) - 1)::INT AS day_of_week,
    count(utilization) AS hours_used, round(avg(utilization), 9) AS mean_utilization
FROM hourly_utilization GROUP BY ALL
