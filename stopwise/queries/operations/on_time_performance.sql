-- uses: observed_arrivals
SELECT agency_id, route_id, service_date, count(*) AS arrivals,
       count(*) FILTER (delay_seconds < -60) AS early,
       count(*) FILTER (delay_seconds BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (delay_seconds > 300) AS late,
       on_time / arrivals AS on_time_share, avg(delay_seconds) AS mean_delay,
       list_sort(list(delay_seconds))[(9 * arrivals + 9) // 10] AS p90_delay
FROM observed_arrivals
WHERE delay_seconds IS NOT NULL
GROUP BY agency_id, ROLLUP (route_id, service_date)
