-- The stored timetable in the form of accepted records.
SELECT 'agency' AS table_name, [agency_id] AS key, list_value(*COLUMNS(*)) AS v
FROM (SELECT COLUMNS(*)::VARCHAR FROM agency)
UNION ALL SELECT 'stops', [stop_id], list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM stops)
UNION ALL SELECT 'routes', [route_id, agency_id], list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM routes)
UNION ALL SELECT 'calendar', [service_id], list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar)
UNION ALL SELECT 'calendar_dates', [service_id, date], list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar_dates)
UNION ALL SELECT 'trips', [trip_id], list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
UNION ALL SELECT 'stop_times', [trip_id, stop_sequence], list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM stop_times)
UNION ALL SELECT 'shapes', [agency_id, shape_id, shape_pt_sequence], list_value(*COLUMNS(*))
FROM (SELECT COLUMNS(*)::VARCHAR FROM shapes)
