-- uses: rolling_volume
SELECT network_id, hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week,
    coalesce(sum(volume), 0) AS total_volume, avg(rolling_3h_volume) AS rolling_3h_volume
FROM rolling_volume GROUP BY ALL
