-- uses: network_parameters
WITH usable AS (
    SELECT *, make_timestamp(epoch_us(issued_at))::DATE AS issued_on FROM utilization_outlooks
    WHERE hour_of_day BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6 AND isfinite(expected_utilization)
), whole_editions AS (
    SELECT network_id, hour_of_day, day_of_week, edition, outlook_id,
        least(greatest(expected_utilization, 0), 1) AS u_pred,
        CASE WHEN u_pred > 0.48 THEN 'surge' WHEN u_pred < 0.36 THEN 'discount' ELSE 'neutral' END AS regime,
        least(22, greatest(10, CASE regime WHEN 'surge' THEN 15 * (1 + alpha * (u_pred - 0.48))
            WHEN 'discount' THEN 15 - beta * (0.36 - u_pred) ELSE 15 * (1 + 0.1 * (u_pred - 0.36) / 0.12) END)) AS p_new
    FROM usable JOIN (SELECT DISTINCT issued_on AS edition FROM usable) ON issued_on <= edition
    JOIN network_parameters USING (network_id) WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY network_id, hour_of_day, day_of_week, edition
        ORDER BY issued_at DESC, outlook_id DESC) = 1
), beginnings AS (
    SELECT * FROM whole_editions WINDOW slot AS (PARTITION BY network_id, hour_of_day, day_of_week ORDER BY edition)
    QUALIFY regime IS DISTINCT FROM lag(regime) OVER slot OR abs(p_new - lag(p_new) OVER slot) > 1e-9
)
SELECT network_id, hour_of_day, day_of_week, (row_number() OVER slot)::INTEGER AS version, edition AS valid_from,
    lead(edition) OVER slot AS valid_to, outlook_id, u_pred, regime, p_new, lag(p_new) OVER slot AS previous_price
FROM beginnings WINDOW slot AS (PARTITION BY network_id, hour_of_day, day_of_week ORDER BY edition)
