SELECT service_type, source_file, file_year,
       count(*) AS row_count,
       count(DISTINCT published_at) AS releases,
       CAST(min(report_date) AS DATE) AS first_date,
       CAST(max(report_date) AS DATE) AS last_date,
       count(*) FILTER (year(report_date) <> file_year) AS rows_outside_year
FROM feed_rows
GROUP BY service_type, source_file, file_year
