-- uses: analytical_base, eda_report
WITH peaks AS (
    SELECT network_id, hour_of_day FROM analytical_base GROUP BY network_id, hour_of_day
    QUALIFY round(avg(mean_utilization), 6)
        >= round(quantile_cont(round(avg(mean_utilization), 6), 0.75) OVER (PARTITION BY network_id), 9)
), lists AS (SELECT network_id, list_sort(list(hour_of_day)) AS hours FROM peaks GROUP BY ALL)
SELECT network_id, total_records AS base_rows, utilization_min, utilization_max, peak_hours AS session_peaks,
    coalesce(hours, []) AS utilization_peaks, list_sort(list_intersect(peak_hours, utilization_peaks)) AS shared_peaks
FROM eda_report LEFT JOIN lists USING (network_id)
