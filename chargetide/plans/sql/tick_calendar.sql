WITH clock AS (
    SELECT tick, try_strptime(printf('%04d-%d-%d %d:%d:%d', cal_year, cal_month, cal_day, cal_hour, cal_minute,
        cal_second),
        '%Y-%m-%d %H:%M:%S') AS ts
    FROM time_index
    WHERE cal_year BETWEEN 1 AND 9999 AND cal_hour BETWEEN 0 AND 23 AND cal_second BETWEEN 0 AND 59
)
SELECT tick, ts, date_trunc('hour', ts) AS hour_start, hour(ts)::INT AS hour_of_day,
    (isodow(ts) - 1)::INT AS day_of_week, (isodow(ts) > 5)::INT AS is_weekend
FROM clock WHERE ts IS NOT NULL
