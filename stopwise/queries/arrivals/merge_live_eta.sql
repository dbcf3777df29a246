-- uses: arrival_variants
SELECT * EXCLUDE (variant)
         REPLACE (first_value(trip_id) OVER same_key AS trip_id,
                  first_value(start_date) OVER same_key AS start_date),
       ('2025-03-31 ' || variant || ':00')::TIMESTAMP AS refreshed_at
FROM arrival_variants
WHERE variant IN ('07:30', '08:00')
WINDOW same_key AS (
    PARTITION BY authority, entity_id, stop_sequence, if(stop_sequence IS NULL, stop_id, NULL)
    ORDER BY variant)
QUALIFY lead(variant) OVER same_key IS NULL
