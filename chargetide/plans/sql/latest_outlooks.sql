SELECT network_id, hour_of_day, day_of_week, outlook_id, make_timestamp(epoch_us(o.issued_at)) AS issued_at,
    least(greatest(expected_utilization, 0), 1) AS u_pred
FROM utilization_outlooks o
WHERE hour_of_day BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6 AND isfinite(expected_utilization)
QUALIFY row_number() OVER (PARTITION BY network_id, hour_of_day, day_of_week ORDER BY o.issued_at DESC,
    outlook_id DESC) = 1
