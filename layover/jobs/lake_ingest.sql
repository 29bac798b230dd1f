SELECT service_type, file_year,
       count(*) AS rows_read,
       count(*) FILTER (NOT accepted) AS rows_rejected,
       count(*) FILTER (accepted) AS rows_stored,
       CAST(sum(TRY_CAST(min_delay AS INTEGER)) FILTER (accepted) AS BIGINT) AS delay_minutes
FROM feed_rows
GROUP BY service_type, file_year
