WITH filled AS (
    SELECT network_id, coalesce(epsilon, 0.25) AS e, coalesce(alpha, 4) AS a, coalesce(beta, 4) AS b,
        if(isfinite(e) AND e BETWEEN 0.1 AND 5, [], ['epsilon'])
            || if(isfinite(a) AND a BETWEEN 1 AND 10, [], ['alpha'])
            || if(isfinite(b) AND b BETWEEN 1 AND 10, [], ['beta']) AS problems,
        len(problems) = 0 AS accepted
    FROM (SELECT network_id FROM networks UNION SELECT network_id FROM utilization_outlooks)
    LEFT JOIN networks USING (network_id)
)
SELECT network_id, if(accepted, e, NULL) AS epsilon, if(accepted, a, NULL) AS alpha, if(accepted, b, NULL) AS beta,
    accepted, problems
FROM filled
