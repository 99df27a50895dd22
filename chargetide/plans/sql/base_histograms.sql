-- uses: analytical_base
WITH metrics AS (
    SELECT network_id, unnest(['utilization', 'kwh_per_session', 'revenue_per_session']) AS metric,
        round(unnest([mean_utilization, total_kwh / sessions_count, base_revenue / sessions_count]), 9) AS x
    FROM analytical_base
), ranges AS (
    SELECT network_id, metric, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM metrics WHERE x IS NOT NULL GROUP BY network_id, metric
), counts AS (
    SELECT network_id, metric, least(floor(round(30 * (x - lo) / (hi - lo), 6)), 29)::INT AS bin_no, count(*) AS n
    FROM metrics JOIN ranges USING (network_id, metric) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT network_id, metric, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
    coalesce(n, 0) AS slots
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (network_id, metric, bin_no)
