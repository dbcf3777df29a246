-- A local time is read with the offset of a day earlier, unless only the later offset fits it.
-- uses: live_eta_presence, trip_zones
WITH zoned AS (
    SELECT e.*, coalesce(z.time_zone, 'UTC') AS zone_name,
           timezone('UTC', timezone(zone_name, eta - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old,
           timezone('UTC', timezone(zone_name, eta + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_new
    FROM live_eta_presence e LEFT JOIN trip_zones z USING (trip_id)
)
SELECT authority, entity_id, stop_sequence, stop_id, trip_id, eta_source, zone_name AS time_zone,
       scheduled_arrival,
       if(eta_source = 'rt_time', timezone(zone_name, timezone('UTC', eta)), eta) AS eta_local,
       CASE WHEN eta_source = 'rt_time' THEN eta
            WHEN timezone(zone_name, timezone('UTC', by_old)) = eta THEN by_old
            WHEN timezone(zone_name, timezone('UTC', by_new)) = eta THEN by_new
            ELSE by_old
       END AS eta_utc
FROM zoned
