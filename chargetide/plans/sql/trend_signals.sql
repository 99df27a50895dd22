-- uses: score_tariffs
SELECT network_id, step,
    step >= 2 AND bool_and(revenue_gain_pct < 0) OVER recent AS all_losses,
    step >= 2 AND bool_and(revenue_gain_pct > 2) OVER recent AS all_strong,
    step >= 2 AND bool_and(revenue_gain_pct < 5) OVER recent AS all_modest,
    step >= 2 AND bool_and(u_actual > 0.8) OVER recent AS all_overloaded,
    step >= 2 AND bool_or(regime = 'surge') OVER recent AS any_surge,
    step >= 2 AND bool_or(regime = 'discount') OVER recent AS any_discount
FROM score_tariffs WINDOW recent AS (PARTITION BY network_id ORDER BY step ROWS 2 PRECEDING)
