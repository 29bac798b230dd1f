SELECT feed, CAST(position AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       count(*) OVER (PARTITION BY column_name) = 3 AS in_all_feeds
FROM (
    SELECT 'bus' AS feed, row_number() OVER () AS position, * FROM (DESCRIBE bus_feed)
    UNION ALL
    SELECT 'streetcar', row_number() OVER (), * FROM (DESCRIBE streetcar_feed)
    UNION ALL
    SELECT 'subway', row_number() OVER (), * FROM (DESCRIBE subway_feed)
)
