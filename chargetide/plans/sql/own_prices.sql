-- uses: accepted_parameters
-- The priced_rows, which have a utilization u and a volume v, priced at their network's own parameters.
SELECT *, CASE WHEN u > 0.48 THEN 'surge' WHEN u < 0.36 THEN 'discount' WHEN u IS NOT NULL THEN 'neutral' END AS regime,
    least(22, greatest(10, CASE regime WHEN 'surge' THEN 15 * (1 + a * (u - 0.48))
        WHEN 'discount' THEN 15 - b * (0.36 - u) WHEN 'neutral' THEN 15 * (1 + 0.1 * (u - 0.36) / 0.12)
        ELSE 15 END)) AS p_new,
    -e * (p_new - 15) / 15 AS free_shift,
    CASE regime WHEN 'surge' THEN greatest(free_shift, -0.3) WHEN 'discount' THEN least(free_shift, 0.4)
        ELSE least(greatest(free_shift, -0.25), 0.25) END AS demand_shift,
    135 * v AS revenue_baseline, p_new * 9 * v * (1 + demand_shift) AS revenue_new
FROM priced_rows JOIN accepted_parameters USING (network_id)
