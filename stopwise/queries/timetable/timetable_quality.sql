-- uses: timed_calls
SELECT 'malformed_time' AS rule_name, trip_id, stop_sequence
FROM timed_calls
WHERE (arrival_time IS NULL) <> (arrives IS NULL) OR (departure_time IS NULL) <> (departs IS NULL)
UNION ALL
SELECT 'departs_before_arrival', trip_id, stop_sequence FROM timed_calls WHERE departs < arrives
UNION ALL
SELECT 'runs_backwards', c.trip_id, c.stop_sequence
FROM timed_calls c
ASOF JOIN (FROM timed_calls WHERE departs IS NOT NULL) p
    ON p.trip_id = c.trip_id AND c.stop_sequence > p.stop_sequence
WHERE c.arrives < p.departs
UNION ALL
SELECT 'too_few_calls', trip_id, NULL
FROM trips t WHERE (SELECT count(*) FROM stop_times c WHERE c.trip_id = t.trip_id) < 2
UNION ALL
SELECT 'unknown_service', trip_id, NULL
FROM trips ANTI JOIN calendar USING (service_id) ANTI JOIN calendar_dates USING (service_id)
UNION ALL
SELECT 'unknown_shape', trip_id, NULL
FROM trips ANTI JOIN shapes USING (agency_id, shape_id)
WHERE shape_id IS NOT NULL
