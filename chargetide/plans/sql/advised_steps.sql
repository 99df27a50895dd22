-- uses: pricing_steps, network_parameters, gate_regime_advice, sanitize_delta_advice
SELECT network_id AS series, s.*, regime, epsilon, alpha, beta, delta_epsilon, delta_alpha, delta_beta, fallback_used,
    if(step >= 2, delta_epsilon IS NOT NULL, NULL) AS update_advised
FROM pricing_steps s JOIN network_parameters USING (network_id) JOIN gate_regime_advice USING (network_id, step)
LEFT JOIN sanitize_delta_advice USING (network_id, step)
