-- uses: prune_live_eta, active_alerts, given_selectors
WITH arrivals AS (
    SELECT e.*, t.agency_id, r.route_type
    FROM prune_live_eta e
    LEFT JOIN trips t USING (trip_id)
    LEFT JOIN routes r ON r.agency_id = t.agency_id AND r.route_id = e.route_id
), selectors AS (
    FROM given_selectors JOIN active_alerts USING (authority, entity_id)
    WHERE coalesce(agency_selector, route_id, trip_id, stop_id) IS NOT NULL
       OR coalesce(route_type, direction_id) IS NOT NULL
), applying AS (
    SELECT DISTINCT e.authority, e.entity_id, e.stop_sequence, e.stop_id, e.trip_id, e.route_id,
           e.eta, s.entity_id AS alert_id, s.severity_level, s.effect
    FROM arrivals e
    LEFT JOIN selectors s ON s.authority = e.authority
        AND (s.agency_selector IS NULL OR s.agency_selector = e.agency_id)
        AND (s.route_id IS NULL OR s.route_id = e.route_id)
        AND (s.route_type IS NULL OR s.route_type = e.route_type)
        AND (s.direction_id IS NULL OR s.direction_id = e.direction_id)
        AND (s.trip_id IS NULL OR s.trip_id = e.trip_id)
        AND (s.stop_id IS NULL OR s.stop_id = e.stop_id)
)
SELECT authority, entity_id, stop_sequence, stop_id, trip_id, route_id, eta,
       count(alert_id) AS alert_count,
       first(alert_id ORDER BY severity_level DESC NULLS LAST, alert_id) AS top_alert_id,
       first(effect ORDER BY severity_level DESC NULLS LAST, alert_id) AS top_effect
FROM applying
GROUP BY ALL
