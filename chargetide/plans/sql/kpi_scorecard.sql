-- uses: forecast_accuracy, kpi_revenue, kpi_demand_response, kpi_congestion
SELECT forecast_accuracy.*, revenue_gain_pct, new_revenue, old_revenue, utilization_before, utilization_after,
    utilization_change_pct, kpi_congestion.* EXCLUDE network_id, customer_response_rate, sessions_shifted_total,
    pricing_efficiency_baseline, pricing_efficiency_dynamic, pricing_efficiency_improvement_pct
FROM forecast_accuracy JOIN kpi_revenue USING (network_id) JOIN kpi_demand_response USING (network_id)
JOIN kpi_congestion USING (network_id)
