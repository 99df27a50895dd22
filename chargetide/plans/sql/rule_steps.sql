-- uses: pricing_steps, tariff_decisions
SELECT network_id AS series, s.*, regime, epsilon, alpha, beta,
    NULL::DOUBLE AS delta_epsilon, NULL::DOUBLE AS delta_alpha, NULL::DOUBLE AS delta_beta
FROM pricing_steps s JOIN tariff_decisions USING (network_id, hour_of_day, day_of_week)
