-- uses: replace_alert_selectors
FROM (
    SELECT *,
           EXISTS (FROM replace_alert_selectors s WHERE s.route_id = t.route_id) AS by_route,
           service_id IN (SELECT service_id FROM calendar_dates WHERE date = DATE '2025-03-31')
               AS by_service
    FROM trips t
)
WHERE by_route OR by_service
