-- uses: analytical_base, pricing_steps, adaptive_tariffs
WITH members AS (
    SELECT network_id, 'base' AS population, mean_utilization AS u FROM analytical_base
    UNION ALL SELECT network_id, 'steps', u_actual FROM pricing_steps
    UNION ALL SELECT network_id, 'outcomes', u_pred FROM adaptive_tariffs
), tried AS (
    SELECT *, CASE WHEN u > 0.48 THEN 'surge' WHEN u < 0.36 THEN 'discount' ELSE 'neutral' END AS own,
        unnest(['surge', 'neutral', 'discount']) AS regime
    FROM members
)
SELECT network_id, population, regime, count(*) FILTER (own = regime) AS slots,
    100 * avg((own = regime)::INT) AS share_pct
FROM tried GROUP BY ALL
