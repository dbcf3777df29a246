-- uses: service_days, entity_rows
WITH statuses AS (
    SELECT trip_update.trip.trip_id, service_date,
           arg_max(coalesce(trip_update.trip.schedule_relationship, 0), received) AS relationship
    FROM entity_rows WHERE kind = 'trip_update'
    GROUP BY ALL
)
SELECT agency_id, route_id, service_date, count(*) AS planned,
       count(*) FILTER (relationship NOT IN (3, 7)) AS operated,
       count(*) FILTER (relationship IN (3, 7)) AS canceled,
       count(*) FILTER (relationship IS NULL) AS unseen
FROM trips
JOIN service_days USING (service_id)
LEFT JOIN statuses USING (trip_id, service_date)
WHERE service_date BETWEEN DATE '2025-03-27' AND DATE '2025-03-30'
GROUP BY ALL
