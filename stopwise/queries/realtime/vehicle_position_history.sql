-- uses: vehicle_reports
SELECT * EXCLUDE (bearing, received)
FROM vehicle_reports
QUALIFY received = max(received) OVER (PARTITION BY authority, vehicle_id, reported_at)
