-- uses: valid_records, stored_records
WITH claims AS (
    SELECT DISTINCT table_name, v[1] AS shared_id, if(table_name = 'trips', v[3], v[2]) AS agency_id
    FROM (FROM valid_records UNION ALL BY NAME FROM stored_records)
    WHERE table_name IN ('stops', 'routes', 'trips')
)
SELECT table_name, shared_id, count(*) AS agency_count,
       list(agency_id ORDER BY agency_id) AS agency_ids
FROM claims
WHERE agency_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
