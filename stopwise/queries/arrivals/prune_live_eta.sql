-- uses: live_eta
SELECT e.*
FROM live_eta e
JOIN (SELECT authority, max(fetched_at) AS clock FROM rt_entities GROUP BY ALL) USING (authority)
WHERE eta IS NULL OR eta >= clock - INTERVAL 5 MINUTE
