-- uses: loop_steps = rule_steps, tuning_run
WITH tested AS (
    SELECT network_id, n, step, epsilon, alpha, beta, step >= n - 1 AND var_pop(revenue_gain_pct) OVER frame < 1
        AND max(parameter_change) OVER (PARTITION BY network_id, n ORDER BY step ROWS (n - 2) PRECEDING) < 0.01
        AND stddev_pop(utilization_new) OVER frame < 0.15 AND max(utilization_new) OVER frame < 0.8
        AND avg(q_actual) OVER frame < 0.8 * baseline_queue AS passes
    FROM (SELECT *, unnest([3, 12, 40]) AS n FROM tuning_run)
    WINDOW frame AS (PARTITION BY network_id, n ORDER BY step ROWS (n - 1) PRECEDING)
), streaks AS (
    SELECT *, step - max(step) FILTER (NOT passes) OVER (PARTITION BY network_id, n ORDER BY step) AS streak FROM tested
)
SELECT network_id, n AS window_size, count(*) FILTER (passes) AS stable_steps, max(streak) AS longest_streak,
    min(step) FILTER (streak >= n) AS converged_step, arg_min(epsilon, step) FILTER (streak >= n) AS epsilon,
    arg_min(alpha, step) FILTER (streak >= n) AS alpha, arg_min(beta, step) FILTER (streak >= n) AS beta
FROM streaks GROUP BY ALL
