SELECT table_name, service_type,
       count(source_file) AS row_count,
       CAST(sum(delay) AS BIGINT) AS delay_minutes,
       CAST(sum(gap) AS BIGINT) AS gap_minutes,
       min(date) AS first_date,
       max(date) AS last_date
FROM table_services LEFT JOIN warehouse_rows USING (service_type)
GROUP BY table_name, service_type
