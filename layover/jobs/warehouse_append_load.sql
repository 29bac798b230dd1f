SELECT run_no, table_name, service_type,
       run_no * count(source_file) AS row_count,
       CAST(run_no * sum(delay) AS BIGINT) AS delay_minutes
FROM (SELECT unnest([1, 2]) AS run_no, * FROM table_services) LEFT JOIN reports USING (service_type)
GROUP BY run_no, table_name, service_type
