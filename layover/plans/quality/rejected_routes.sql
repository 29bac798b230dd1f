SELECT service_type, route_text,
       count(*) AS rejected_rows,
       CAST(sum(TRY_CAST(min_delay AS INTEGER)) AS BIGINT) AS delay_minutes,
       CAST(min(report_date) AS DATE) AS first_date,
       CAST(max(report_date) AS DATE) AS last_date
FROM feed_rows
WHERE NOT accepted
GROUP BY service_type, route_text
