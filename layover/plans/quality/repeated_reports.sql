SELECT service_type, CAST(date_trunc('month', report_date) AS DATE) AS month,
       CAST(sum(copies) AS BIGINT) AS row_count,
       count(*) AS distinct_reports,
       count(*) FILTER (copies > 1) AS repeated_reports,
       count(*) FILTER (releases > 1) AS republished_reports,
       CAST(sum((copies - 1) * coalesce(TRY_CAST(min_delay AS INTEGER), 0)) AS BIGINT) AS excess_minutes
FROM (
    SELECT service_type, report_date, time_text, day_name, route_text, line, place_text, cause,
           min_delay, min_gap, direction, vehicle,
           count(*) AS copies, count(DISTINCT published_at) AS releases
    FROM feed_rows
    GROUP BY ALL
)
GROUP BY ALL
