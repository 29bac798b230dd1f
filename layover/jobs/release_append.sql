SELECT service_type, published_at,
       CASE WHEN published_at < TIMESTAMP '2023-01-01' THEN 1 ELSE 2 END AS run_no,
       count(*) AS row_count,
       CAST(sum(delay) AS BIGINT) AS delay_minutes,
       min(date) AS first_date
FROM warehouse_rows
GROUP BY service_type, published_at
