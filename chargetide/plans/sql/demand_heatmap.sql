-- uses: analytical_base
SELECT *
FROM (SELECT network_id, hour_of_day, day_of_week, sessions_count FROM analytical_base)
PIVOT (avg(sessions_count) FOR day_of_week IN (0 AS mon, 1 AS tue, 2 AS wed, 3 AS thu, 4 AS fri, 5 AS sat, 6 AS sun))
