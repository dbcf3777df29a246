-- The number of trips under way is greatest at the start of some trip.
-- uses: service_days, timed_calls
WITH spans AS (
    SELECT agency_id, route_id, service_date, trip_id, starts, ends
    FROM (
        SELECT trip_id, min(least(arrives, departs)) AS starts,
               max(greatest(arrives, departs)) AS ends
        FROM timed_calls GROUP BY ALL
    )
    JOIN trips USING (trip_id)
    JOIN service_days USING (service_id)
    WHERE starts IS NOT NULL
), covered AS (
    SELECT a.*, count(*) FILTER (b.starts <= a.starts AND a.starts < b.ends) AS under_way
    FROM spans a JOIN spans b USING (agency_id, route_id, service_date)
    GROUP BY ALL
)
SELECT agency_id, route_id, service_date, count(*) AS trips, min(starts) AS first_second,
       max(ends) AS last_second, sum(ends - starts)::BIGINT AS service_seconds,
       max(under_way) AS peak_trips
FROM covered
GROUP BY ALL
