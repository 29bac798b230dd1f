WITH bus_rows AS (
    SELECT *, (report_date, route_text, time_text, day_name, place_text, cause,
               min_delay, min_gap, direction, vehicle) AS report
    FROM raw_rows WHERE service_type = 'bus'
),
times AS (
    SELECT source_file, published_at AS time,
           lead(published_at) OVER in_file AS next_time,
           row_number() OVER in_file AS step,
           max(published_at) FILTER (is_edition) OVER in_file AS edition
    FROM (SELECT source_file, published_at, bool_or(reissued) AS is_edition FROM bus_rows GROUP BY ALL)
    WINDOW in_file AS (PARTITION BY source_file ORDER BY published_at)
),
held AS (
    SELECT source_file, report, time, next_time, step, count(*) AS copies, min(row_index) AS row_index,
           arg_min({'reissued': reissued, 'published_at': published_at}, row_index) AS origin
    FROM times JOIN bus_rows USING (source_file)
    WHERE accepted AND CASE WHEN reissued THEN published_at = edition
                            ELSE edition IS NULL AND published_at <= time END
    GROUP BY ALL
),
periods AS (
    SELECT source_file, min(time) AS valid_from, arg_min(row_index, time) AS row_index,
           last(next_time ORDER BY time) AS valid_to, copies, unnest(arg_min(origin, time))
    FROM (SELECT *, step - row_number() OVER (PARTITION BY source_file, report, copies ORDER BY time) AS run
          FROM held)
    GROUP BY source_file, report, copies, run
)
SELECT source_file, valid_from, row_index, valid_to, copies, any_value(date) AS report_date,
       any_value(route) AS route, any_value(place) AS place, any_value(cause) AS incident,
       any_value(delay) AS min_delay
FROM periods JOIN cleaned_rows USING (source_file, row_index, reissued, published_at)
WHERE service_type = 'bus'
GROUP BY ALL
