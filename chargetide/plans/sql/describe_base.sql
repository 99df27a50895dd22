-- uses: analytical_base
WITH doubles AS (SELECT network_id, COLUMNS(* EXCLUDE network_id)::DOUBLE FROM analytical_base)
SELECT network_id, column_name, count(x) AS value_count, avg(x) AS mean_value, round(stddev_samp(x), 9) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM doubles UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE network_id)))
GROUP BY ALL
