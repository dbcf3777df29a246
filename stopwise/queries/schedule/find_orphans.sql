-- uses: valid_records
WITH without_agency AS (
    SELECT feed_seq, table_name, row_pos, 'agency' AS parent_table, missing_id
    FROM (SELECT *, if(table_name = 'shapes', v[1], v[2]) AS missing_id FROM valid_records) r
    WHERE table_name IN ('stops', 'routes', 'shapes')
      AND NOT EXISTS (FROM agency WHERE agency_id = missing_id)
      AND NOT EXISTS (
          FROM valid_records p
          WHERE p.table_name = 'agency' AND p.v[1] = missing_id AND p.feed_seq <= r.feed_seq)
), without_route AS (
    SELECT feed_seq, table_name, row_pos, 'routes', v[2]
    FROM valid_records r
    WHERE table_name = 'trips'
      AND NOT EXISTS (FROM routes WHERE route_id = v[2] AND agency_id = v[3])
      AND NOT EXISTS (
          FROM valid_records p ANTI JOIN without_agency USING (feed_seq, table_name, row_pos)
          WHERE p.table_name = 'routes' AND p.v[1] = r.v[2] AND p.v[2] = r.v[3]
            AND p.feed_seq <= r.feed_seq)
), without_trip AS (
    SELECT feed_seq, table_name, row_pos, 'trips', v[1]
    FROM valid_records r
    WHERE table_name = 'stop_times'
      AND NOT EXISTS (FROM trips WHERE trip_id = v[1])
      AND NOT EXISTS (
          FROM valid_records p ANTI JOIN without_route USING (feed_seq, table_name, row_pos)
          WHERE p.table_name = 'trips' AND p.v[1] = r.v[1] AND p.feed_seq <= r.feed_seq)
), without_stop AS (
    SELECT feed_seq, table_name, row_pos, 'stops', v[4]
    FROM valid_records r
    WHERE table_name = 'stop_times'
      AND NOT EXISTS (FROM stops WHERE stop_id = v[4])
      AND NOT EXISTS (
          FROM valid_records p ANTI JOIN without_agency USING (feed_seq, table_name, row_pos)
          WHERE p.table_name = 'stops' AND p.v[1] = r.v[4] AND p.feed_seq <= r.feed_seq)
)
FROM without_agency
UNION ALL FROM without_route
UNION ALL FROM without_trip
UNION ALL FROM without_stop
