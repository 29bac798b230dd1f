SELECT service_type, date_trunc('hour', moment) AS hour_start,
       count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, max(delay) AS max_delay
FROM reports
WHERE moment IS NOT NULL
GROUP BY ALL
