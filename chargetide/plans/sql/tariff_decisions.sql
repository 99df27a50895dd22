-- uses: latest_outlooks, network_parameters
SELECT network_id, hour_of_day, day_of_week, u_pred, epsilon, alpha, beta,
    CASE WHEN u_pred > 0.48 THEN 'surge' WHEN u_pred < 0.36 THEN 'discount' ELSE 'neutral' END AS regime,
    least(22, greatest(10, CASE regime WHEN 'surge' THEN 15 * (1 + alpha * (u_pred - 0.48))
        WHEN 'discount' THEN 15 - beta * (0.36 - u_pred) ELSE 15 * (1 + 0.1 * (u_pred - 0.36) / 0.12) END)) AS p_new,
    if(regime = 'surge', (u_pred - 0.48) / 0.52, 0) AS surge_scalar,
    if(regime = 'discount', (0.36 - u_pred) / 0.36, 0) AS discount_scalar,
    format(CASE regime WHEN 'surge' THEN 'Surge: u={}% > threshold=48%'
        WHEN 'discount' THEN 'Discount: u={}% < threshold=36%'
        ELSE 'Neutral: u={}% in [36%, 48%]' END, round((100 * u_pred)::DECIMAL(18, 6), 2)::VARCHAR) AS rationale
FROM latest_outlooks JOIN network_parameters USING (network_id) WHERE accepted
