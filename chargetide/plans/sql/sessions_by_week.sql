-- uses: delivery_weeks
-- The sessions received by the end of each week, with every week's networks made distinct.
SELECT s.* REPLACE ({'week': monday, 'id': network_id} AS network_id)
FROM charging_sessions s JOIN delivery_weeks ON epoch_us(received_at) < epoch_us(monday + 7)
