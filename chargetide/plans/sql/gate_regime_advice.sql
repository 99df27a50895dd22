-- uses: rule_steps, extract_advice, advice_members
WITH labels AS (
    SELECT network_id, step, CASE WHEN title IS NULL THEN 'neutral'
        WHEN content::VARCHAR IN ('"surge"', '"neutral"', '"discount"') THEN content ->> '$'
            ELSE 'invalid' END AS advised_regime
    FROM extract_advice LEFT JOIN (SELECT * FROM advice_members WHERE title = 'regime') USING (network_id, step, kind)
    WHERE kind = 'regime' AND advice_json IS NOT NULL
)
SELECT network_id, step, u_pred, s.regime AS rule_regime, advised_regime, u_pred > 0.558 OR u_pred < 0.264 AS gate_open,
    if(gate_open AND advised_regime <> 'invalid', advised_regime, s.regime) AS regime,
    advised_regime IS NULL OR (gate_open AND advised_regime = 'invalid') AS fallback_used
FROM rule_steps s LEFT JOIN labels USING (network_id, step)
