-- uses: upsert_trip_updates, listed_stops
SELECT authority, entity_id, pos, fetch_id, trip_id, nullif(u.stop_sequence, 0) AS stop_sequence,
       if(coalesce(u.stop_sequence, 0) = 0, 'no_stop_given', 'no_such_call') AS reason
FROM (FROM listed_stops QUALIFY received = max(received) OVER (PARTITION BY authority, entity_id))
JOIN upsert_trip_updates t USING (authority, entity_id)
WHERE t.schedule_relationship NOT IN (3, 7) AND u.schedule_relationship IS DISTINCT FROM 1
  AND coalesce(u.stop_id, '') = ''
  AND NOT EXISTS (
      FROM stop_times c
      WHERE c.trip_id = t.trip_id AND c.stop_sequence = nullif(u.stop_sequence, 0))
