-- uses: service_days
WITH services AS (
    (SELECT service_id FROM calendar UNION SELECT service_id FROM calendar_dates)
    EXCEPT SELECT service_id FROM service_days WHERE service_date >= DATE '2025-04-01'
), gone AS (
    FROM trips SEMI JOIN services USING (service_id)
), staying AS (
    FROM trips ANTI JOIN services USING (service_id)
), lost (table_name, removed_id, agency_id) AS (
    SELECT 'routes', route_id, agency_id FROM routes
    SEMI JOIN gone USING (route_id, agency_id) ANTI JOIN staying USING (route_id, agency_id)
    UNION ALL SELECT 'shapes', shape_id, agency_id FROM shapes
    SEMI JOIN gone USING (shape_id, agency_id) ANTI JOIN staying USING (shape_id, agency_id)
    UNION ALL SELECT 'calendar', service_id, NULL FROM calendar
    SEMI JOIN services USING (service_id)
    UNION ALL SELECT 'calendar_dates', service_id, NULL FROM calendar_dates
    SEMI JOIN services USING (service_id)
    UNION ALL SELECT 'trips', trip_id, NULL FROM gone
    UNION ALL SELECT 'stop_times', trip_id, NULL FROM stop_times SEMI JOIN gone USING (trip_id)
)
SELECT *, count(*) AS rows_deleted FROM lost GROUP BY ALL
