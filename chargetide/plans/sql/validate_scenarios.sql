WITH filled AS (
    SELECT scenario_id, coalesce(baseline_tariff, 15) AS baseline_tariff, coalesce(price_floor, 10) AS price_floor,
        coalesce(price_cap, 22) AS price_cap, coalesce(discount_threshold, 0.36) AS discount_threshold,
        coalesce(surge_threshold, 0.48) AS surge_threshold, coalesce(epsilon, 0.25) AS epsilon,
        coalesce(alpha, 4) AS alpha, coalesce(beta, 4) AS beta
    FROM tariff_scenarios
), finite AS (
    SELECT scenario_id, if(isfinite(COLUMNS(* EXCLUDE scenario_id)), COLUMNS(* EXCLUDE scenario_id), NULL) FROM filled
), tested AS (
    SELECT *, if(0 < price_floor AND price_floor < price_cap, [], ['bounds'])
        || if(baseline_tariff BETWEEN price_floor AND price_cap, [], ['baseline'])
        || if(0 < discount_threshold AND discount_threshold < surge_threshold, [], ['thresholds'])
        || if(epsilon BETWEEN 0.1 AND 5, [], ['epsilon']) || if(alpha BETWEEN 1 AND 10, [], ['alpha'])
        || if(beta BETWEEN 1 AND 10, [], ['beta']) AS problems
    FROM finite
)
SELECT * EXCLUDE problems, len(problems) = 0 AS accepted, problems FROM tested
