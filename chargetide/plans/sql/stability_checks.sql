-- uses: loop_steps = rule_steps, tuning_run
WITH measured AS (
    SELECT *, var_pop(revenue_gain_pct) OVER forty AS spread, stddev_pop(utilization_new) OVER forty AS swing,
        max(utilization_new) OVER forty AS highest, avg(q_actual) OVER forty AS queue,
        max(parameter_change) OVER (run ROWS 38 PRECEDING) AS moved,
        max(step) FILTER (NOT stable) OVER run AS last_failure
    FROM tuning_run WINDOW run AS (PARTITION BY series ORDER BY step),
        forty AS (PARTITION BY series ORDER BY step ROWS 39 PRECEDING)
)
SELECT network_id, step, round(spread, 12) AS gain_variance, round(moved, 12) AS max_parameter_change,
    round(swing, 12) AS utilization_std, round(highest, 12) AS utilization_max, round(queue, 12) AS queue_mean,
    spread < 1 AS revenue_stable, moved < 0.01 AS parameters_stable,
    swing < 0.15 AND highest < 0.8 AS utilization_healthy,
    queue < 0.8 * baseline_queue AS queue_reduced, step - last_failure AS streak
FROM measured WHERE step >= 39
