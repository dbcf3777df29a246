-- uses: vehicle_reports
SELECT authority, vehicle_id, reported_at, fetch_id, trip_id, latitude, longitude, bearing, speed
FROM vehicle_reports
WHERE latitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY authority, vehicle_id ORDER BY reported_at DESC, received DESC) = 1
