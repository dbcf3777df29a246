WITH weekly AS (
    SELECT service_id, day::DATE AS service_date
    FROM (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM calendar
    )
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1
)
SELECT *, false AS added
FROM (FROM weekly EXCEPT SELECT service_id, date FROM calendar_dates WHERE exception_type = 2)
UNION ALL
SELECT *, true
FROM (SELECT service_id, date FROM calendar_dates WHERE exception_type = 1 EXCEPT FROM weekly)
