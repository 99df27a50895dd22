-- uses: analytical_base
SELECT network_id,
    coalesce(['weekday', 'weekend'][is_weekend + 1],
        ['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'][day_of_week + 1]) AS segment,
    coalesce(b.hour_of_day, -1) AS hour_of_day, count(*) AS slots, avg(sessions_count) AS sessions_mean,
    avg(mean_utilization) AS utilization_mean
FROM analytical_base b
GROUP BY network_id, GROUPING SETS ((is_weekend, b.hour_of_day), (is_weekend), (day_of_week))
