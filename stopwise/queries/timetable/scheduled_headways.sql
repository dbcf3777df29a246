-- uses: service_days, timed_calls
WITH gaps AS (
    SELECT agency_id, route_id, direction_id, stop_id,
           departs - lag(departs) OVER (
               PARTITION BY agency_id, route_id, direction_id, stop_id ORDER BY departs) AS gap
    FROM timed_calls JOIN trips USING (trip_id) JOIN service_days USING (service_id)
    WHERE service_date = DATE '2025-03-31' AND departs IS NOT NULL
      AND pickup_type IS DISTINCT FROM 1
)
SELECT agency_id, route_id, direction_id, stop_id, count(*) AS departures, min(gap) AS min_gap,
       max(gap) AS max_gap, avg(gap) AS mean_gap,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait
FROM gaps
GROUP BY ALL
