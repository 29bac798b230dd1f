WITH layouts(table_name, names) AS (
    VALUES
        ('bus_delays', ['Date', 'Bus_Route', 'Time', 'Day', 'Location', 'Incident', 'Min Delay', 'Min Gap', 'Direction', 'Bus_Number']),
        ('streetcar_delays', ['Date', 'Strcar_Route', 'Time', 'Day', 'Location', 'Incident', 'Min Delay', 'Min Gap', 'Direction', 'Strcar_Number']),
        ('subway_delays', ['Date', 'Time', 'Day', 'Station', 'Min Delay', 'Min Gap', 'Direction', 'Line', 'Train_Num', 'Delay_Code', 'Code_Description']),
        ('road_delays', ['Date', 'Time', 'Day', 'Location', 'Incident', 'Min Delay', 'Min Gap', 'Direction', 'service_type']),
        ('all_delays', ['Date', 'Time', 'Day', 'Min Delay', 'Min Gap', 'Direction', 'service_type'])
),
road AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM road_rows),
table_rows AS (
    SELECT service_type || '_delays' AS table_name,
           [date, route, time_text, day_name, place, cause, delay, gap, direction, vehicle] AS cells
    FROM road
    UNION ALL
    SELECT 'subway_delays', [date, time_text, day_name, place, delay, gap, direction, line_name, vehicle, code, description]
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM coded_rows)
    UNION ALL
    SELECT 'road_delays', [date, time_text, day_name, place || ', Toronto', cause, delay, gap, direction, service_type]
    FROM road
    UNION ALL
    SELECT 'all_delays', [date, time_text, day_name, delay, gap, direction, service_type]
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM warehouse_rows)
)
SELECT table_name, column_name,
       count(cells) AS row_count,
       count(cells) - count(cells[position]) AS null_count,
       count(*) FILTER (trim(cells[position], ' ') = '') AS blank_count,
       null_count / nullif(row_count, 0) AS null_share
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position FROM layouts)
LEFT JOIN table_rows USING (table_name)
GROUP BY table_name, column_name
