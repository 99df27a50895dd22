-- uses: score_tariffs, trend_signals
WITH RECURSIVE signals AS (SELECT * FROM trend_signals JOIN score_tariffs USING (network_id, step)),
candidates AS (SELECT network_id, step FROM signals WHERE regime = 'neutral' AND all_losses),
cuts AS (
    SELECT network_id, min(step) AS step FROM candidates GROUP BY network_id
    UNION ALL
    SELECT c.network_id, min(c.step) FROM cuts JOIN candidates c
        ON c.network_id = cuts.network_id AND c.step >= cuts.step + 5
    GROUP BY c.network_id
)
SELECT network_id, step,
    CASE WHEN is_cut THEN -0.02 WHEN regime = 'neutral' AND all_strong THEN 0.01 ELSE 0 END::DOUBLE AS delta_epsilon,
    if(any_surge AND all_modest, 0.05, 0)::DOUBLE AS delta_alpha,
    if(any_discount AND all_losses, 0.05, 0)::DOUBLE AS delta_beta,
    0.1 / (1 + 0.001 * step::DOUBLE) AS learning_rate
FROM signals LEFT JOIN (SELECT *, true AS is_cut FROM cuts) USING (network_id, step)
