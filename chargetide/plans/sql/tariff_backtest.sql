-- uses: priced_rows = hours_with_history, own_prices
SELECT network_id, hour_start, history_hours, u AS u_pred, u_actual, regime, p_new, revenue_baseline, revenue_new
FROM own_prices
