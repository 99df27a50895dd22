-- uses: adaptive_tariffs
SELECT network_id, count(*) AS n_samples, sqrt(avg((u_pred - u_actual) ** 2)) AS rmse,
    avg(abs(u_pred - u_actual)) AS mae,
    if(count(DISTINCT u_actual) > 1, 1 - sum((u_pred - u_actual) ** 2) / regr_sxx(u_actual, u_actual), 0) AS r2
FROM adaptive_tariffs GROUP BY network_id
