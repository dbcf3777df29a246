-- uses: entity_rows, listed_stops
WITH mentioning AS (
    SELECT authority, fetched_at, vehicle.trip.trip_id AS trip, vehicle.trip.route_id AS route,
           vehicle.stop_id AS stop
    FROM entity_rows WHERE kind = 'vehicle'
    UNION ALL
    SELECT authority, fetched_at, trip_update.trip.trip_id, trip_update.trip.route_id, NULL
    FROM entity_rows WHERE kind = 'trip_update'
    UNION ALL
    SELECT authority, fetched_at, NULL, NULL, u.stop_id FROM listed_stops
    UNION ALL
    SELECT authority, fetched_at, s.trip.trip_id, s.route_id, s.stop_id
    FROM (SELECT *, unnest(alert.informed_entity) AS s FROM entity_rows WHERE kind = 'alert')
), known (id_kind, unknown_id) AS (
    SELECT 'trip', trip_id FROM trips
    UNION SELECT 'route', route_id FROM routes
    UNION SELECT 'stop', stop_id FROM stops
)
SELECT authority, id_kind, unknown_id, count(*) AS mentions,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (UNPIVOT mentioning ON trip, route, stop INTO NAME id_kind VALUE unknown_id)
ANTI JOIN known USING (id_kind, unknown_id)
WHERE unknown_id <> ''
GROUP BY ALL
