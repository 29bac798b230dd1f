SELECT service_type, source_file, file_year,
       count(*) AS row_count,
       CAST(sum(delay) AS BIGINT) AS delay_minutes,
       max(date) AS last_date,
       bool_or(reissued) AS reissued
FROM refreshed_rows
GROUP BY service_type, source_file, file_year
