-- The named row sets that every other statement may select from.
raw_rows AS (
    SELECT *,
           service_type = 'subway' OR coalesce(regexp_full_match(
               route_text, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *'), false) AS accepted,
           TRY_CAST(regexp_extract(source_file, '-data-([0-9]{4})', 1) AS INTEGER) AS file_year
    FROM (
        SELECT 'bus' AS service_type, false AS reissued, row_index, report_date, time_text, day_name,
               route_text, NULL AS line, location_text AS place_text, incident AS cause,
               min_delay, min_gap, direction, vehicle, source_file, published_at
        FROM bus_feed
        UNION ALL
        SELECT 'bus', true, row_index, report_date, time_text, day_name, route_text, NULL,
               location_text, incident, min_delay, min_gap, direction, vehicle, source_file, published_at
        FROM bus_reissue
        UNION ALL
        SELECT 'streetcar', false, row_index, report_date, time_text, day_name, line, NULL,
               location_text, incident, min_delay, min_gap, bound, vehicle, source_file, published_at
        FROM streetcar_feed
        UNION ALL
        SELECT 'subway', false, NULL, report_date, time_text, day_name, NULL, line,
               station, code, min_delay, min_gap, bound, vehicle, source_file, published_at
        FROM subway_feed
    )
),
feed_rows AS (SELECT * FROM raw_rows WHERE NOT reissued),
cleaned_rows AS (
    SELECT *,
           date + to_minutes(hour * 60 + TRY_CAST(split_part(time_text, ':', 2) AS INTEGER)) AS moment,
           CAST(date_trunc('month', date) AS DATE) AS month
    FROM (
        SELECT service_type, reissued, row_index, source_file, file_year, published_at,
               time_text, day_name, line, cause, direction,
               CAST(report_date AS DATE) AS date,
               TRY_CAST(trunc(TRY_CAST(trim(route_text) AS DOUBLE)) AS INTEGER) AS route,
               array_to_string(list_transform(string_split(lower(place_text), ' '),
                                              lambda word: upper(word[1]) || word[2:]), ' ') AS place,
               TRY_CAST(min_delay AS INTEGER) AS delay,
               TRY_CAST(min_gap AS INTEGER) AS gap,
               TRY_CAST(vehicle AS INTEGER) AS vehicle,
               CASE
                   WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
                       THEN TRY_CAST(split_part(time_text, ':', 1) AS INTEGER)
                   WHEN regexp_full_match(time_text, '(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M')
                       THEN TRY_CAST(split_part(time_text, ':', 1) AS INTEGER) % 12
                            + CASE WHEN time_text LIKE '%PM' THEN 12 ELSE 0 END
               END AS hour
        FROM raw_rows
        WHERE accepted
    )
),
reports AS (SELECT * FROM cleaned_rows WHERE NOT reissued),
road_rows AS (SELECT * FROM reports WHERE service_type <> 'subway'),
subway_rows AS (
    SELECT *,
           CASE line
               WHEN 'YU' THEN 'Yonge-University (YU)'
               WHEN 'BD' THEN 'Bloor-Danforth (BD)'
               WHEN 'SRT' THEN 'Scarborough (SRT)'
               WHEN 'SHP' THEN 'Sheppard (SHP)'
               ELSE line
           END AS line_name
    FROM reports
    WHERE service_type = 'subway'
),
code_list AS (
    SELECT unnamed_2 AS code, unnamed_3 AS description FROM code_sheet WHERE unnamed_2 <> 'SUB RMENU CODE'
    UNION ALL
    SELECT unnamed_6, unnamed_7 FROM code_sheet WHERE unnamed_2 <> 'SUB RMENU CODE' AND unnamed_6 IS NOT NULL
),
coded_rows AS (SELECT * FROM subway_rows JOIN code_list ON cause = code),
warehouse_rows AS (
    SELECT * FROM road_rows
    UNION ALL
    SELECT * EXCLUDE (line_name, code, description) FROM coded_rows
),
latest_editions AS (
    SELECT source_file, max(published_at) AS published_at FROM bus_reissue GROUP BY source_file
),
refreshed_rows AS (
    SELECT * FROM warehouse_rows
    WHERE service_type <> 'bus' OR source_file NOT IN (SELECT source_file FROM latest_editions)
    UNION ALL
    SELECT * FROM cleaned_rows SEMI JOIN latest_editions USING (source_file, published_at) WHERE reissued
),
services(service_type) AS (VALUES ('bus'), ('streetcar'), ('subway')),
table_services(table_name, service_type) AS (
    VALUES ('bus_delays_table', 'bus'), ('streetcar_delays_table', 'streetcar'),
           ('subway_delays_table', 'subway'),
           ('road_delays_table', 'bus'), ('road_delays_table', 'streetcar'),
           ('all_delays_table', 'bus'), ('all_delays_table', 'streetcar'), ('all_delays_table', 'subway')
)
