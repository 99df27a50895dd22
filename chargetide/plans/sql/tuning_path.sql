-- Every step of loop_steps, priced and scored with the parameters that the steps before it led to.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, bool_or(regime = 'surge') OVER recent AS any_surge,
        bool_or(regime = 'discount') OVER recent AS any_discount,
        bool_and(u_actual > 0.8) OVER recent AS all_overloaded
    FROM loop_steps WINDOW recent AS (PARTITION BY series ORDER BY step ROWS 2 PRECEDING)
), walk AS (
    SELECT series, -1::BIGINT AS step, epsilon AS next_e, alpha AS next_a, beta AS next_b, -9::BIGINT AS last_cut,
        NULL::DOUBLE AS e, NULL::DOUBLE AS a, NULL::DOUBLE AS b, NULL::DOUBLE AS p, NULL::DOUBLE AS shift,
        NULL::DOUBLE AS gain, NULL::DOUBLE AS gain_before
    FROM steps WHERE step = 0
    UNION ALL
    SELECT series, step, least(greatest(e + rate * de, 0.1), 5), least(greatest(a + rate * da, 1), 10),
        least(greatest(b + rate * db, 1), 10), if(cuts, step, last_cut), e, a, b, price, moved, g0, g1
    FROM (
        SELECT s.series, s.step, w.last_cut, w.next_e AS e, w.next_a AS a, w.next_b AS b, w.gain AS g1,
            least(22, greatest(10, CASE regime WHEN 'surge' THEN 15 * (1 + next_a * (u_pred - 0.48))
                WHEN 'discount' THEN 15 - next_b * (0.36 - u_pred)
                    ELSE 15 * (1 + 0.1 * (u_pred - 0.36) / 0.12) END)) AS price,
            -next_e * (price - 15) / 15 AS free_shift,
            CASE regime WHEN 'surge' THEN greatest(free_shift, -0.3) WHEN 'discount' THEN least(free_shift, 0.4)
                ELSE least(greatest(free_shift, -0.25), 0.25) END AS moved,
            round(100 * (price * 9 * demand_volume * greatest(0.01, 1 + moved) / (135 * demand_volume) - 1), 9) AS g0,
            greatest(g0, w.gain, w.gain_before) AS best,
            if(s.step >= 2, 0.1 / (1 + 0.001 * s.step::DOUBLE), 0) AS rate,
            s.step >= 2 AND delta_epsilon IS NULL AND regime = 'neutral' AND best < 0 AND s.step - w.last_cut
                >= 5 AS cuts,
            coalesce(if(delta_epsilon > 0 AND best < 0, 0, delta_epsilon),
                CASE WHEN cuts THEN -0.02 WHEN regime = 'neutral' AND least(g0, w.gain, w.gain_before) > 2 THEN 0.01
                    ELSE 0 END) AS de,
            coalesce(if(delta_alpha < 0 AND regime = 'surge' AND all_overloaded, 0, delta_alpha),
                if(any_surge AND best < 5, 0.05, 0)) AS da,
            coalesce(delta_beta, if(any_discount AND best < 0, 0.05, 0)) AS db
        FROM walk w JOIN steps s ON s.series = w.series AND s.step = w.step + 1
    )
)
SELECT s.* EXCLUDE (epsilon, alpha, beta), e AS epsilon, a AS alpha, b AS beta, p AS p_new, shift AS demand_shift,
    135 * demand_volume AS revenue_baseline, p * 9 * demand_volume * greatest(0.01, 1 + shift) AS revenue_new,
    gain AS revenue_gain_pct, least(greatest(u_actual + 0.1 * shift, 0), 1) AS utilization_new,
    0.33 * gain + 33 * (utilization_new - u_actual)
        - 0.34 * least(100, 100 * (q_actual - baseline_queue) / greatest(baseline_queue, 0.1)) AS reward,
    revenue_new / (9 * demand_volume) AS pricing_efficiency,
    greatest(abs(e - lag(e) OVER run), abs(a - lag(a) OVER run), abs(b - lag(b) OVER run)) AS parameter_change
FROM loop_steps s JOIN walk USING (series, step)
WINDOW run AS (PARTITION BY series ORDER BY step)
