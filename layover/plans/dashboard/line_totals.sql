SELECT line_name AS Line,
       count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, avg(delay) AS avg_delay,
       CAST(sum(gap) AS BIGINT) AS gap_minutes,
       count(*) FILTER (delay > 0) AS delaying_incidents
FROM coded_rows
GROUP BY line_name
