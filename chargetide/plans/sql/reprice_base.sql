-- uses: final_parameters, analytical_base
SELECT network_id, time_step, hour_of_day, day_of_week, is_peak_hour, mean_utilization, epsilon, alpha, beta,
    CASE WHEN u > 0.48 THEN 'surge' WHEN u < 0.36 THEN 'discount' WHEN u IS NOT NULL THEN 'neutral' END AS regime,
    if(u IS NULL, NULL, least(22, greatest(10, CASE regime WHEN 'surge' THEN 15 * (1 + alpha * (u - 0.48))
        WHEN 'discount' THEN 15 - beta * (0.36 - u) ELSE 15 * (1 + 0.1 * (u - 0.36) / 0.12) END))) AS p_new,
    if(u IS NULL, NULL, least(greatest(u * (1 - epsilon * (p_new - 15) / 15), 0), 1)) AS utilization_after
FROM (SELECT *, mean_utilization AS u FROM analytical_base) JOIN final_parameters USING (network_id)
