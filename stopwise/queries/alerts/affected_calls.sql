-- Each alert with every dated call that it affects.
-- uses: dated_timetable, upsert_alerts, given_selectors, replace_alert_periods
WITH calls AS (
    SELECT c.*, route_type, epoch(coalesce(departs_at, arrives_at))::BIGINT AS instant
    FROM dated_timetable c LEFT JOIN routes USING (agency_id, route_id)
    WHERE instant IS NOT NULL
), selectors AS (
    SELECT s.*, coalesce(agency_selector, trip_id, stop_id) IS NOT NULL AS anywhere,
           (SELECT list(agency_id) FROM schedule_archives a WHERE a.authority = s.authority) AS own
    FROM given_selectors s
    WHERE anywhere OR route_id IS NOT NULL OR coalesce(route_type, direction_id) IS NOT NULL
), matches AS MATERIALIZED (
    SELECT authority, entity_id, c.service_date, c.trip_id, c.stop_sequence, c.stop_id, instant
    FROM selectors s
    JOIN calls c ON (s.stop_id IS NULL OR s.stop_id = c.stop_id)
        AND (s.route_id IS NULL OR s.route_id = c.route_id)
        AND (s.trip_id IS NULL OR s.trip_id = c.trip_id)
        AND (s.agency_selector IS NULL OR s.agency_selector = c.agency_id)
        AND (s.route_type IS NULL OR s.route_type = c.route_type)
        AND (s.direction_id IS NULL OR s.direction_id = c.direction_id)
        AND (anywhere OR list_contains(own, c.agency_id))
)
SELECT DISTINCT authority, entity_id, effect, service_date, trip_id, stop_sequence, stop_id
FROM matches
JOIN upsert_alerts USING (authority, entity_id)
LEFT JOIN replace_alert_periods USING (authority, entity_id)
WHERE (start_time IS NULL OR start_time <= instant) AND (end_time IS NULL OR end_time > instant)
