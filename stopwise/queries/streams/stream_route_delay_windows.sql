-- uses: entity_rows
WITH readings AS (
    SELECT DISTINCT authority, trip_update.trip.trip_id, trip_update.timestamp AS second_read,
           trip_update.delay
    FROM entity_rows
    WHERE kind = 'trip_update' AND trip_update.timestamp BETWEEN 1 AND 32536771199
      AND trip_update.delay IS NOT NULL
      AND coalesce(trip_update.trip.schedule_relationship, 0) NOT IN (3, 7)
)
SELECT agency_id, route_id, make_timestamp((second_read // 300 - back) * 300000000) AS window_start,
       count(*) AS readings, count(*) FILTER (delay > 300) AS late_readings,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM readings) JOIN trips USING (trip_id)
GROUP BY ALL
