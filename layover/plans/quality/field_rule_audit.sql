SELECT service_type, source_file,
       count(*) AS row_count,
       count(*) FILTER (no_date) AS bad_date,
       count(*) FILTER (no_time) AS bad_time,
       count(*) FILTER (wrong_day) AS bad_day,
       count(*) FILTER (wrong_delay) AS bad_delay,
       count(*) FILTER (wrong_gap) AS bad_gap,
       count(*) FILTER (wrong_direction) AS bad_direction,
       count(*) FILTER (no_date OR no_time OR wrong_day OR wrong_delay OR wrong_gap OR wrong_direction) AS failing_rows
FROM (
    SELECT service_type, source_file,
           date IS NULL AS no_date,
           hour IS NULL AS no_time,
           date IS NOT NULL AND day_name IS DISTINCT FROM dayname(date) AS wrong_day,
           coalesce(delay, -1) < 0 AS wrong_delay,
           coalesce(gap, -1) < greatest(coalesce(delay, 0), 0) AS wrong_gap,
           upper(direction) NOT IN ('N', 'S', 'E', 'W', 'NB', 'SB', 'EB', 'WB', 'B', 'BW') AS wrong_direction
    FROM reports
)
GROUP BY service_type, source_file
