-- The trips with the time zone of their agency, or UTC.
SELECT trips.*, coalesce(known.name, 'UTC') AS time_zone
FROM trips
LEFT JOIN agency USING (agency_id)
LEFT JOIN pg_timezone_names() known ON known.name = agency_timezone
