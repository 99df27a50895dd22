-- uses: advised_tariffs, gate_regime_advice, pricing_steps, tariff_decisions, advice_members
WITH texts AS (
    SELECT network_id, step, max(content ->> '$') FILTER (kind = 'regime' AND title = 'rationale') AS reason,
        max(content ->> '$') FILTER (kind = 'delta' AND title = 'reflection') AS thought
    FROM advice_members WHERE json_type(content) = 'VARCHAR' GROUP BY ALL
), rules AS (
    SELECT network_id, step, rationale AS rule_reason
    FROM pricing_steps JOIN tariff_decisions USING (network_id, hour_of_day, day_of_week)
)
SELECT network_id, step, time_step, o.u_pred, o.regime, p_new, epsilon AS elasticity_used,
    rule_regime, advised_regime, gate_open, if(gate_open AND NOT o.fallback_used, 'adviser', 'rule') AS decided_by,
    coalesce(NOT gate_open AND advised_regime NOT IN (rule_regime, 'invalid'), false) AS adviser_overruled,
    if(o.regime = 'surge', (o.u_pred - 0.48) / 0.52, 0) AS surge_scalar,
    if(o.regime = 'discount', (0.36 - o.u_pred) / 0.36, 0) AS discount_scalar, o.fallback_used, update_advised,
    coalesce(if(o.regime = advised_regime, reason, NULL), if(o.regime = rule_regime, rule_reason, NULL)) AS rationale,
    if(update_advised, thought, NULL) AS reflection
FROM advised_tariffs o JOIN gate_regime_advice USING (network_id, step) JOIN rules USING (network_id, step)
LEFT JOIN texts USING (network_id, step)
