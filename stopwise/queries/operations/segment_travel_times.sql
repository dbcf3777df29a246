-- uses: numbered_arrivals
WITH timed AS (
    SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
           date_diff('second', a.observed_at, b.observed_at) AS took,
           b.delay_seconds - a.delay_seconds AS lost
    FROM numbered_arrivals a JOIN numbered_arrivals b USING (authority, trip_id, service_date)
    WHERE b.n = a.n + 1 AND took >= 0
)
SELECT from_stop_id, to_stop_id, count(*) AS passages,
       list_sort(list(took))[(passages + 1) // 2] AS median_seconds,
       list_sort(list(took))[(9 * passages + 9) // 10] AS p90_seconds,
       avg(lost) AS mean_lost_seconds
FROM timed
GROUP BY from_stop_id, to_stop_id
