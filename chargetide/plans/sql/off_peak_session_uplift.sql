-- uses: reprice_base, analytical_base
SELECT network_id, count(*) FILTER (regime = 'discount') AS off_peak_slots,
    sum(if(regime = 'discount', sessions_count, 0))::BIGINT AS sessions_before,
    sum(if(regime = 'discount', sessions_count * least(epsilon * (15 - p_new) / 15, 0.4), 0)) AS sessions_added,
    if(sessions_before > 0, 100 * sessions_added / sessions_before, 0) AS session_uplift_pct
FROM reprice_base JOIN analytical_base USING (network_id, time_step) GROUP BY network_id
