-- The last payload `v` of each vehicle entity, with its coordinates rounded to seven places.
-- A float times ten million is exact as a double, so the rounding is that of the exact value.
-- uses: last_entity_rows
SELECT authority, entity_id, fetch_id, fetched_at, vehicle AS v,
       try_cast(try_cast(round(vehicle.position.latitude::DOUBLE * 1e7) AS BIGINT) * 0.0000001
                AS DECIMAL(10, 7)) AS latitude,
       try_cast(try_cast(round(vehicle.position.longitude::DOUBLE * 1e7) AS BIGINT) * 0.0000001
                AS DECIMAL(10, 7)) AS longitude
FROM last_entity_rows
WHERE kind = 'vehicle'
