-- uses: timetable_columns, stored_records
WITH RECURSIVE needed_stops (agency_id, stop_id) AS (
    FROM (
        SELECT agency_id, stop_id FROM stops
        UNION SELECT agency_id, stop_id FROM stop_times JOIN trips USING (trip_id)
    )
    UNION
    SELECT n.agency_id, s.parent_station FROM needed_stops n JOIN stops s USING (stop_id)
), needed (agency_id, table_name, id) AS (
    SELECT agency_id, 'stops', stop_id FROM needed_stops
    UNION SELECT agency_id, unnest(['agency', 'routes', 'shapes']), agency_id FROM agency
    UNION SELECT agency_id, unnest(['trips', 'stop_times']), trip_id FROM trips
    UNION SELECT agency_id, unnest(['calendar', 'calendar_dates']), service_id FROM trips
), exported AS (
    SELECT agency_id, n.table_name, len(list_filter(v, lambda cell: cell <> '')) AS filled
    FROM needed n JOIN stored_records r
        ON r.table_name = n.table_name AND id = key[if(r.table_name = 'routes', 2, 1)]
)
SELECT agency_id, table_name || '.txt' AS file_name, count(filled) AS records,
       coalesce(sum(filled), 0)::BIGINT AS filled_cells
FROM (SELECT DISTINCT agency_id, table_name FROM agency, timetable_columns)
LEFT JOIN exported USING (agency_id, table_name)
GROUP BY ALL
