-- The observed arrivals with `n`, the place of their call within its trip.
-- uses: observed_arrivals
FROM observed_arrivals
JOIN (
    SELECT trip_id, stop_sequence, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) n
    FROM stop_times
) USING (trip_id, stop_sequence)
