-- uses: eda_report, peak_comparison, weekly_patterns
WITH days AS (
    SELECT network_id, max(utilization_mean) FILTER (segment = 'weekday') AS weekday,
        max(utilization_mean) FILTER (segment = 'weekend') AS weekend
    FROM weekly_patterns WHERE hour_of_day = -1 GROUP BY ALL
), shown AS (
    SELECT *,
        [coalesce(round(x::DECIMAL(38, 6), 1) || '%', 'n/a') FOR x IN [peak_slot_pct, peak_session_pct,
            100 * utilization_mean, 100 * utilization_std, 100 * utilization_min, 100 * utilization_max,
            100 * peak_utilization, 100 * offpeak_utilization, 100 * weekday, 100 * weekend]] AS pct,
        [round(x::DECIMAL(38, 6), 2) FOR x IN [mean_kwh_per_session, mean_revenue, mean_revenue_per_session]] AS cents
    FROM eda_report JOIN peak_comparison USING (network_id) JOIN days USING (network_id)
)
SELECT network_id, unnest(range(1, 8))::INT AS line_no, unnest([
    'Peak hours: ' || if(peak_hour_count = 0, 'n/a', array_to_string(peak_hours, ', ')),
    'Peak share: ' || pct[1] || ' of slots, ' || pct[2] || ' of sessions',
    'Sessions: ' || total_sessions || ' total, ' || round(mean_sessions::DECIMAL(38, 6), 1) || ' per slot, '
        || cents[1] || ' kWh each',
    'Revenue: ' || round(total_revenue::DECIMAL(38, 6)) || ' total, ' || cents[2] || ' per slot, '
        || cents[3] || ' per session',
    'Utilization: mean ' || pct[3] || ', std ' || pct[4] || ', range ' || pct[5] || ' to ' || pct[6],
    'Bands: discount ' || discount_slots || ', neutral ' || neutral_slots || ', surge ' || surge_slots,
    'Periods: peak ' || pct[7] || ', off-peak ' || pct[8] || ', weekday ' || pct[9] || ', weekend ' || pct[10]
]) AS line_text
FROM shown
