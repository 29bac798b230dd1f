SELECT service_type, route,
       count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, avg(delay) AS avg_delay,
       max(delay) AS max_delay,
       CAST(sum(gap) AS BIGINT) AS gap_minutes,
       count(DISTINCT vehicle) FILTER (vehicle <> 0) AS vehicles
FROM road_rows
GROUP BY service_type, route
