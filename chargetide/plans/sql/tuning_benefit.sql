-- uses: adaptive_tariffs, score_tariffs, network_parameters
WITH tuned AS (
    SELECT t.*, -s.epsilon * (p_new - 15) / 15 AS free_shift,
        CASE regime WHEN 'surge' THEN greatest(free_shift, -0.3) WHEN 'discount' THEN least(free_shift, 0.4)
            ELSE least(greatest(free_shift, -0.25), 0.25) END AS starting_shift,
        revenue_baseline / 15 * p_new * (1 + starting_shift) AS like_for_like
    FROM adaptive_tariffs t JOIN network_parameters s USING (network_id)
)
SELECT network_id, count(*) AS steps_run, sum(fixed.revenue_new) AS fixed_revenue,
    sum(tuned.revenue_new) AS tuned_revenue,
    round(100 * (sum(like_for_like) / fixed_revenue - 1), 9) AS price_gain_pct,
    round(100 * (tuned_revenue / fixed_revenue - 1), 9) AS tuning_gain_pct,
    avg(tuned.reward) - avg(fixed.reward) AS mean_reward_change, max(abs(tuned.p_new - fixed.p_new)) AS max_price_change
FROM tuned JOIN score_tariffs fixed USING (network_id, step) GROUP BY network_id
