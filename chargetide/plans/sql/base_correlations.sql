-- uses: analytical_base
WITH doubles AS (SELECT network_id, COLUMNS(* EXCLUDE network_id)::DOUBLE FROM analytical_base),
cells AS (
    SELECT network_id, time_step, title, x FROM doubles
    UNPIVOT INCLUDE NULLS (x FOR title IN (sessions_count, total_kwh,
        avg_kwh_per_session, base_revenue, mean_utilization, hour_of_day, day_of_week, is_weekend, is_peak_hour))
), pairs AS (
    SELECT network_id, a.title AS column_a, b.title AS column_b, count(a.x + b.x) AS pair_count,
        CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (network_id, time_step) GROUP BY 1, 2, 3
)
SELECT * EXCLUDE r, round(r, 9) AS correlation, round(r * r, 9) AS r_squared FROM pairs
