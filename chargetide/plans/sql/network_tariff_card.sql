-- uses: priced_rows = usual_load, own_prices
SELECT network_id, hour_of_day, day_of_week, mean_utilization, total_volume, regime, p_new, demand_shift,
    revenue_baseline, revenue_new, round(100 * (revenue_new / revenue_baseline - 1), 9) AS revenue_gain_pct
FROM own_prices
