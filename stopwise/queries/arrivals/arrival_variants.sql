-- The live arrivals in four variants: from all rows under either null policy, and from the rows
-- fetched until each of two refresh times.
-- uses: entity_rows, timed_calls
WITH visible AS (
    SELECT *, variant = 'presence' AS presence
    FROM (SELECT *, unnest(['parity', 'presence', '07:30', '08:00']) AS variant FROM entity_rows)
    WHERE CASE variant WHEN '07:30' THEN fetched_at <= TIMESTAMP '2025-03-31 07:30:00'
                       WHEN '08:00' THEN fetched_at <= TIMESTAMP '2025-03-31 08:00:00'
                       ELSE true END
), last_rows AS (
    SELECT variant, presence, kind, authority, entity_id, trip_update AS t, vehicle AS v
    FROM visible
    QUALIFY received = max(received) OVER (PARTITION BY variant, kind, authority, entity_id)
), updates AS (
    SELECT variant, authority, entity_id, nullif(t.trip.trip_id, '') AS trip_id,
           nullif(t.trip.route_id, '') AS route_id, nullif(t.trip.start_date, '') AS start_date,
           if(presence, t.trip.direction_id, coalesce(t.trip.direction_id, 0)) AS direction_id,
           coalesce(t.trip.schedule_relationship, 0) AS relationship,
           nullif(t.vehicle.id, '') AS vehicle_id, nullif(t.vehicle.label, '')
           AS vehicle_label,
           if(presence, t.delay, nullif(t.delay, 0)) AS delay
    FROM last_rows WHERE kind = 'trip_update'
), lists AS (
    SELECT variant, presence, authority, entity_id, trip_update.stop_time_update AS listed
    FROM visible
    WHERE kind = 'trip_update' AND len(trip_update.stop_time_update) > 0
    QUALIFY received = max(received) OVER (PARTITION BY variant, authority, entity_id)
), stop_updates AS (
    SELECT variant, authority, entity_id, pos, nullif(u.stop_id, '') AS stop_id,
           if(presence, u.stop_sequence, nullif(u.stop_sequence, 0)) AS stop_sequence,
           coalesce(u.schedule_relationship, 0) AS relationship,
           if(presence OR u.arrival IS NULL, u.arrival.time, coalesce(u.arrival.time, 0)) AS time,
           if(presence OR u.arrival IS NULL, u.arrival.delay, coalesce(u.arrival.delay, 0)) AS delay
    FROM (SELECT *, unnest(listed) AS u, generate_subscripts(listed, 1) AS pos FROM lists)
), vehicles AS (
    SELECT variant, authority, v.trip.trip_id,
           if(presence, v.current_status, coalesce(v.current_status, 2)) AS status,
           if(presence, v.position.latitude, nullif(v.position.latitude, 0))::DOUBLE AS lat,
           if(presence, v.position.longitude, nullif(v.position.longitude, 0))::DOUBLE AS lon,
           if(presence, v.position.bearing, nullif(v.position.bearing, 0)) AS bearing,
           if(presence, v.position.speed, nullif(v.position.speed, 0)) AS speed,
           if(presence, v.occupancy_status, coalesce(v.occupancy_status, 0)) AS occupancy_status
    FROM last_rows WHERE kind = 'vehicle'
    QUALIFY row_number() OVER (
        PARTITION BY variant, authority, v.trip.trip_id
        ORDER BY if(presence, v.timestamp, nullif(v.timestamp, 0)) DESC NULLS LAST, entity_id) = 1
), resolved AS (
    SELECT u.*, s.stop_sequence, coalesce(s.stop_id, c.stop_id) AS at_stop,
           s.relationship AS stop_relationship, s.time, s.delay AS stop_delay,
           if(regexp_full_match(u.start_date, '[0-9]{8}') AND u.start_date >= '0001',
              try_strptime(u.start_date, '%Y%m%d'), NULL) + to_seconds(c.arrives) AS scheduled
    FROM updates u
    JOIN stop_updates s USING (variant, authority, entity_id)
    LEFT JOIN timed_calls c ON c.trip_id = u.trip_id AND c.stop_sequence = s.stop_sequence
    WHERE u.relationship NOT IN (3, 7) AND s.relationship <> 1 AND at_stop IS NOT NULL
    QUALIFY pos = max(pos) OVER (
        PARTITION BY variant, authority, entity_id, s.stop_sequence,
                     if(s.stop_sequence IS NULL, s.stop_id, NULL))
)
SELECT e.variant, e.authority, e.entity_id, e.trip_id, coalesce(e.route_id, t.route_id) AS route_id,
       r.route_short_name, r.route_long_name, t.trip_headsign,
       coalesce(e.direction_id, t.direction_id) AS direction_id, e.start_date, e.vehicle_id,
       e.vehicle_label, e.relationship AS trip_schedule_relationship, e.stop_sequence,
       e.at_stop AS stop_id, s.stop_name, e.scheduled AS scheduled_arrival,
       CASE WHEN e.time BETWEEN 0 AND 32536771199 THEN make_timestamp(e.time * 1000000)
            WHEN e.time IS NULL THEN e.scheduled + to_seconds(coalesce(e.stop_delay, e.delay, 0))
       END AS eta,
       coalesce(if(e.time IS NULL, NULL, 'rt_time'), if(e.stop_delay IS NULL, NULL, 'rt_delay'),
                if(e.delay IS NULL, 'scheduled', 'trip_delay')) AS eta_source,
       coalesce(e.stop_delay, e.delay) AS delay_seconds,
       e.stop_relationship AS stop_schedule_relationship, v.status AS vehicle_current_status,
       try_cast(try_cast(round(v.lat * 1e7) AS BIGINT) * 0.0000001 AS DECIMAL(10, 7))
           AS vehicle_lat,
       try_cast(try_cast(round(v.lon * 1e7) AS BIGINT) * 0.0000001 AS DECIMAL(10, 7))
           AS vehicle_lon,
       v.bearing AS vehicle_bearing, v.speed AS vehicle_speed, v.occupancy_status
FROM resolved e
LEFT JOIN trips t ON t.trip_id = e.trip_id
LEFT JOIN stops s ON s.stop_id = e.at_stop
LEFT JOIN vehicles v
    ON v.variant = e.variant AND v.authority = e.authority AND v.trip_id = e.trip_id
LEFT JOIN routes r ON r.route_id = coalesce(e.route_id, t.route_id)
QUALIFY row_number() OVER (
    PARTITION BY e.variant, e.authority, e.entity_id, e.stop_sequence, e.at_stop
    ORDER BY r.agency_id IS DISTINCT FROM t.agency_id, r.agency_id) = 1
