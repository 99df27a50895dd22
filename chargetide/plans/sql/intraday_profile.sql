-- uses: analytical_base
SELECT network_id, hour_of_day, avg(sessions_count) AS sessions_mean,
    round(stddev_samp(sessions_count), 9) AS sessions_std,
    avg(mean_utilization) AS utilization_mean, round(stddev_samp(mean_utilization), 9) AS utilization_std,
    avg(base_revenue) AS revenue_mean, sum(total_kwh) AS total_kwh
FROM analytical_base GROUP BY ALL
