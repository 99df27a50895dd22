-- The starting parameters of every network in priced_rows that is not refused.
SELECT network_id, coalesce(epsilon, 0.25) AS e, coalesce(alpha, 4) AS a, coalesce(beta, 4) AS b
FROM (SELECT DISTINCT network_id FROM priced_rows) LEFT JOIN networks USING (network_id)
WHERE e BETWEEN 0.1 AND 5 AND a BETWEEN 1 AND 10 AND b BETWEEN 1 AND 10
