SELECT service_type, cause AS Incident,
       count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, avg(delay) AS avg_delay,
       sum(delay) / nullif(sum(sum(delay)) OVER (PARTITION BY service_type), 0) AS delay_share
FROM road_rows
GROUP BY service_type, cause
