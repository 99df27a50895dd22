-- uses: loop_steps = rule_steps, tuning_run
SELECT network_id, step, time_step, hour_of_day, is_peak_hour, u_pred, u_actual, q_pred, q_actual, epsilon, alpha, beta,
    regime, p_new, demand_shift, revenue_baseline, revenue_new, revenue_gain_pct, utilization_new, reward,
    pricing_efficiency, converged
FROM tuning_run
