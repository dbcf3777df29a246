-- The calls with their readable service times in seconds.
SELECT * EXCLUDE (a, d),
       a[1] * 3600 + a[2] * 60 + a[3] AS arrives, d[1] * 3600 + d[2] * 60 + d[3] AS departs
FROM (
    SELECT *,
           if(regexp_full_match(arrival_time, '[0-9]{1,3}(:[0-9]{1,3}){2}'),
              string_split(arrival_time, ':'), NULL)::BIGINT[] AS a,
           if(regexp_full_match(departure_time, '[0-9]{1,3}(:[0-9]{1,3}){2}'),
              string_split(departure_time, ':'), NULL)::BIGINT[] AS d
    FROM stop_times
)
