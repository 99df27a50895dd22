-- uses: tuning_path
-- The steps of tuning_path up to the 40th stable one in a row.
WITH tested AS (
    SELECT *, step >= 39 AND var_pop(revenue_gain_pct) OVER forty < 1
        AND max(parameter_change) OVER (PARTITION BY series ORDER BY step ROWS 38 PRECEDING) < 0.01
        AND stddev_pop(utilization_new) OVER forty < 0.15 AND max(utilization_new) OVER forty < 0.8
        AND avg(q_actual) OVER forty < 0.8 * baseline_queue AS stable
    FROM tuning_path WINDOW forty AS (PARTITION BY series ORDER BY step ROWS 39 PRECEDING)
), flagged AS (
    SELECT *, bool_and(stable) OVER (PARTITION BY series ORDER BY step ROWS 39 PRECEDING) AS converged FROM tested
)
SELECT * FROM flagged
QUALIFY step <= coalesce(min(step) FILTER (converged) OVER (PARTITION BY series), step)
