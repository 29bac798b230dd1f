SELECT service_type, day_name AS "Day", hour,
       count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, avg(delay) AS avg_delay
FROM warehouse_rows
GROUP BY service_type, day_name, hour
