-- uses: given_selectors
SELECT * REPLACE (nullif(route_type, 0) AS route_type, nullif(direction_id, 0) AS direction_id)
FROM given_selectors
