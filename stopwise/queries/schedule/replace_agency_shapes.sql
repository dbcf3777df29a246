-- uses: load_shapes
FROM load_shapes
QUALIFY feed_seq IS NOT NULL OR count(feed_seq) OVER (PARTITION BY agency_id) = 0
