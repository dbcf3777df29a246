-- uses: arrival_variants
SELECT variant AS policy, authority, eta_source, count(*) AS etas,
       count(*) FILTER (eta IS NULL) AS null_etas,
       count(*) FILTER (eta = TIMESTAMP '1970-01-01') AS epoch_etas,
       count(*) FILTER (scheduled_arrival IS NULL) AS unscheduled,
       count(*) FILTER (vehicle_lat IS NOT NULL AND vehicle_lon IS NOT NULL) AS with_position
FROM arrival_variants
WHERE variant IN ('parity', 'presence')
GROUP BY ALL
