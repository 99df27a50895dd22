-- uses: zone_features
WITH marked AS (
    SELECT *, NOT coalesce(utilization > 0.8 AND lag(utilization) OVER history > 0.8
        AND ts - lag(ts) OVER history <= INTERVAL 60 MINUTE, false) AS breaks
    FROM zone_features WHERE ts IS NOT NULL WINDOW history AS (PARTITION BY network_id, zone_id ORDER BY ts, tick)
), runs AS (
    SELECT *, sum(breaks::INT) OVER (PARTITION BY network_id, zone_id ORDER BY ts, tick) AS run FROM marked
)
SELECT network_id, zone_id, first(tick ORDER BY ts, tick) AS first_tick, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS readings, max(utilization) AS peak_utilization, avg(queue_length_proxy) AS mean_queue
FROM runs WHERE utilization > 0.8 GROUP BY network_id, zone_id, run HAVING count(*) >= 3
