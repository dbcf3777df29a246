-- The current selectors of each alert, with their zeros.
-- uses: last_entity_rows
SELECT authority, entity_id, (n - 1)::INTEGER AS pos,
       nullif(s.agency_id, '') AS agency_selector, nullif(s.route_id, '') AS route_id,
       s.route_type, s.direction_id,
       nullif(s.trip.trip_id, '') AS trip_id, nullif(s.stop_id, '') AS stop_id
FROM (
    SELECT *, unnest(alert.informed_entity) AS s, generate_subscripts(alert.informed_entity, 1) AS n
    FROM last_entity_rows WHERE kind = 'alert'
)
