-- uses: observed_arrivals, stop_prediction_history
WITH errors AS (
    SELECT authority,
           least(30, (epoch_us(observed_at) - epoch_us(fetched_at)) // 300000000 * 5)::INTEGER
               AS horizon_minutes,
           if(arrival_time BETWEEN 1 AND 32536771199,
              arrival_time, epoch(scheduled_at)::BIGINT + arrival_delay)
               - epoch(observed_at)::BIGINT AS off_by
    FROM observed_arrivals
    JOIN stop_prediction_history USING (authority, trip_id, service_date, stop_sequence)
    WHERE fetched_at < observed_at
)
SELECT authority, horizon_minutes, count(*) AS predictions, avg(off_by) AS mean_error,
       avg(abs(off_by)) AS mean_abs_error, count(*) FILTER (abs(off_by) <= 60) AS within_minute
FROM errors
WHERE off_by IS NOT NULL
GROUP BY ALL
