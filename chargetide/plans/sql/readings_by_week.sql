-- uses: delivery_weeks
-- The readings received by the end of each week, with every week's networks made distinct.
SELECT r.* REPLACE ({'week': monday, 'id': network_id} AS network_id)
FROM zone_readings r JOIN delivery_weeks ON epoch_us(received_at) < epoch_us(monday + 7)
