SELECT 'agency' AS table_name, count(*) AS row_count FROM agency
UNION ALL SELECT 'stops', count(*) FROM stops
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'calendar', count(*) FROM calendar
UNION ALL SELECT 'calendar_dates', count(*) FROM calendar_dates
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'stop_times', count(*) FROM stop_times
UNION ALL SELECT 'shapes', count(*) FROM shapes
UNION ALL SELECT unnest([
    'gtfs_fetches', 'rt_authorities', 'feed_fetches', 'vehicle_positions',
    'vehicle_carriage_details', 'trip_updates', 'stop_time_updates', 'alerts',
    'alert_active_periods', 'alert_informed_entities', 'alert_translations', 'live_eta'
]), 0
