SELECT origin, service_type, CAST(year(date) AS INTEGER) AS year,
       count(*) AS incidents,
       CAST(sum(delay) AS BIGINT) AS delay_minutes,
       count(DISTINCT place) AS places
FROM (
    SELECT 'feed' AS origin, service_type, date, delay, place FROM reports
    UNION ALL
    SELECT archive, service_type, date, delay, place FROM archive_reports
)
GROUP BY ALL
