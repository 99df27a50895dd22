-- uses: analytical_base, validate_scenarios
WITH slots AS (
    SELECT network_id, mean_utilization AS u, if(total_volume > 0, total_volume, greatest(1, total_kwh / 9)) AS v,
        unnest((SELECT list(scenario_id) FROM validate_scenarios WHERE accepted)) AS scenario_id
    FROM analytical_base WHERE mean_utilization IS NOT NULL
), scored AS (
    SELECT network_id, scenario_id, v, baseline_tariff AS flat, u > surge_threshold AS surges,
        u < discount_threshold AS discounts,
        least(price_cap, greatest(price_floor, CASE WHEN surges THEN flat * (1 + alpha * (u - surge_threshold))
            WHEN discounts THEN flat - beta * (discount_threshold - u)
            ELSE flat * (1 + 0.1 * (u - discount_threshold) / (surge_threshold - discount_threshold)) END)) AS p,
        -epsilon * (p - flat) / flat AS free_shift,
        CASE WHEN surges THEN greatest(free_shift, -0.3) WHEN discounts THEN least(free_shift, 0.4)
            ELSE least(greatest(free_shift, -0.25), 0.25) END AS shift
    FROM slots JOIN validate_scenarios USING (scenario_id)
), totals AS (
    SELECT network_id, scenario_id, count(*) FILTER (surges) AS surge_slots,
        count(*) FILTER (discounts) AS discount_slots,
        sum(flat * 9 * v) AS revenue_baseline, sum(p * 9 * v * greatest(0.01, 1 + shift)) AS revenue_new,
        round(100 * (revenue_new / revenue_baseline - 1), 9) AS revenue_gain_pct
    FROM scored GROUP BY network_id, scenario_id
)
SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY round(revenue_gain_pct, 6) DESC,
    scenario_id)::INT AS scenario_rank
FROM totals
