-- uses: advised_tariffs
SELECT network_id, count(*) AS steps_run, avg(revenue_gain_pct) AS mean_gain_pct, avg(reward) AS mean_reward,
    arg_max(epsilon, step) AS epsilon, arg_max(alpha, step) AS alpha, arg_max(beta, step) AS beta,
    arg_max(converged, step) AS converged, count(*) FILTER (NOT fallback_used) AS pricing_advised,
    count(*) FILTER (fallback_used) AS pricing_fallbacks, 100 * pricing_advised / count(*) AS pricing_advised_pct,
    count(*) FILTER (update_advised) AS updates_advised, count(*) FILTER (NOT update_advised) AS update_fallbacks,
    coalesce(100 * avg(update_advised::INT), 0) AS updates_advised_pct
FROM advised_tariffs GROUP BY network_id
