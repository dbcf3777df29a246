SELECT authority, url, poll_at AS created_at
FROM rt_snapshots
QUALIFY row_number() OVER (PARTITION BY authority ORDER BY poll_at, fetched_at, fetch_id) = 1
