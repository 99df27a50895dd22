-- uses: blended_utilization, tick_calendar
SELECT network_id, hour_start, count(utilization) AS ticks_used, avg(utilization) AS utilization
FROM blended_utilization JOIN tick_calendar USING (tick) GROUP BY ALL
