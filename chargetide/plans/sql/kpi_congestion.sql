-- uses: reprice_base
WITH slots AS (
    SELECT *, is_peak_hour = max(is_peak_hour) OVER (PARTITION BY network_id) AS counts_as_peak
    FROM reprice_base WHERE mean_utilization IS NOT NULL
)
SELECT network_id, count(*) FILTER (mean_utilization < 0.36) AS off_peak_before,
    count(*) FILTER (utilization_after < 0.36) AS off_peak_after, off_peak_after - off_peak_before AS off_peak_uplift,
    if(off_peak_before > 0, 100 * off_peak_uplift / off_peak_before, 0) AS off_peak_uplift_pct,
    avg(greatest(0, 10 * (mean_utilization - 0.5))) FILTER (counts_as_peak) AS queue_before_peak,
    avg(greatest(0, 10 * (utilization_after - 0.5))) FILTER (counts_as_peak) AS queue_after_peak,
    queue_before_peak - queue_after_peak AS queue_reduction,
    if(queue_before_peak > 0, 100 * queue_reduction / queue_before_peak, 0) AS queue_reduction_pct
FROM slots GROUP BY network_id
