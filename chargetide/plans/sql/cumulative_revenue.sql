-- uses: analytical_base
SELECT network_id, time_step, base_revenue,
    sum(base_revenue) OVER (PARTITION BY network_id ORDER BY time_step) AS running_revenue
FROM analytical_base
