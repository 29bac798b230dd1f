WITH calendar AS (
    SELECT service_type, CAST(unnest((
        SELECT generate_series(make_date(year(min(date)), 1, 1), make_date(year(max(date)), 12, 31), INTERVAL 1 DAY)
        FROM reports
    )) AS DATE) AS date
    FROM services
),
silent_days AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY service_type ORDER BY date) AS INTEGER) AS run
    FROM (FROM calendar EXCEPT SELECT service_type, date FROM reports)
)
SELECT service_type, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM silent_days
GROUP BY service_type, run
