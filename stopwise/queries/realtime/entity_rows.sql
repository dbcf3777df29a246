-- The distinct entity rows with their kind, numbered by `received` in the order they came in.
SELECT * REPLACE (coalesce(entity_id, '') AS entity_id),
       entity_id IS NOT NULL AS has_id,
       CASE WHEN vehicle IS NOT NULL THEN 'vehicle'
            WHEN trip_update IS NOT NULL THEN 'trip_update'
            WHEN alert IS NOT NULL THEN 'alert'
       END AS kind,
       if(kind = 'vehicle', vehicle.trip.start_date, trip_update.trip.start_date) AS date_text,
       if(regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '0001',
          try_strptime(date_text, '%Y%m%d')::DATE, NULL) AS service_date,
       row_number() OVER (ORDER BY fetched_at, fetch_id, entity_pos) AS received
FROM (SELECT DISTINCT ON (fetch_id, entity_pos) * FROM rt_entities)
