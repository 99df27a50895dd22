-- uses: tick_calendar
-- The readings received before each midnight and before the end of time, with every cutoff's networks made distinct.
SELECT r.* REPLACE ({'cutoff': cutoff, 'id': network_id} AS network_id)
FROM zone_readings r, (SELECT ts::DATE AS cutoff FROM tick_calendar UNION SELECT DATE '99999-01-01')
WHERE epoch_us(received_at) < epoch_us(cutoff)
