-- The text archives, one row per data line, as further named row sets.
csv_headers AS (
    SELECT *, list_transform(names, lambda name: CASE name
                  WHEN 'Report Date' THEN 'Date' WHEN 'Line' THEN 'Route' WHEN 'Bound' THEN 'Direction'
                  ELSE name END) AS headings
    FROM (
        SELECT source_file, min(line_no) AS header_no, count(*) - 1 AS data_lines,
               string_split(arg_min(line_text, line_no), ',') AS names
        FROM road_csv_lines
        GROUP BY source_file
    )
),
csv_fields AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_formed,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(
                   CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           ) AS fields
    FROM road_csv_lines JOIN csv_headers USING (source_file)
    WHERE line_no > header_no
),
archive_lines AS (
    SELECT 'csv' AS archive, source_file, line_no, line_text,
           CASE WHEN source_file ILIKE '%streetcar%' THEN 'streetcar' ELSE 'bus' END AS service_type,
           fields[list_position(headings, 'Date')] AS date_text,
           fields[list_position(headings, 'Time')] AS time_text,
           fields[list_position(headings, 'Day')] AS day_name,
           fields[list_position(headings, 'Route')] AS route_text,
           NULL AS line,
           fields[list_position(headings, 'Location')] AS place_text,
           fields[list_position(headings, 'Incident')] AS cause,
           fields[list_position(headings, 'Min Delay')] AS delay_text,
           fields[list_position(headings, 'Min Gap')] AS gap_text,
           fields[list_position(headings, 'Direction')] AS direction,
           fields[list_position(headings, 'Vehicle')] AS vehicle_text,
           well_formed AND len(fields) = len(headings) AS intact
    FROM csv_fields
    UNION ALL
    SELECT 'json', source_file, line_no, line_text, 'subway',
           record ->> 'Date', record ->> 'Time', record ->> 'Day', NULL, record ->> 'Line',
           record ->> 'Station', record ->> 'Code', record ->> 'Min Delay', record ->> 'Min Gap',
           record ->> 'Bound', record ->> 'Vehicle', coalesce(json_type(record) = 'OBJECT', false)
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS record FROM subway_json_lines)
),
judged_lines AS (
    SELECT *,
           CASE
               WHEN trim(line_text, ' ') = '' THEN 'blank'
               WHEN NOT intact THEN 'malformed'
               WHEN archive = 'csv' AND numbers[1] IS NULL THEN 'route'
           END AS reason
    FROM (
        SELECT *, list_transform([route_text, delay_text, gap_text, vehicle_text], lambda text: CASE
                      WHEN regexp_full_match(text, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                      THEN trunc(TRY_CAST(trim(text) AS DOUBLE)) END) AS numbers
        FROM archive_lines
    )
),
archive_reports AS (
    SELECT archive, service_type, source_file, line_no,
           CAST(CASE
               WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(date_text, '%m/%d/%Y')
               WHEN regexp_full_match(date_text, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                   THEN try_strptime(date_text, '%Y/%m/%d')
           END AS DATE) AS date,
           time_text, day_name, TRY_CAST(numbers[1] AS INTEGER) AS route, line,
           array_to_string(list_transform(string_split(lower(place_text), ' '),
                                          lambda word: upper(word[1]) || word[2:]), ' ') AS place,
           cause, TRY_CAST(numbers[2] AS INTEGER) AS delay, TRY_CAST(numbers[3] AS INTEGER) AS gap,
           direction, TRY_CAST(numbers[4] AS INTEGER) AS vehicle
    FROM judged_lines
    WHERE reason IS NULL
)
