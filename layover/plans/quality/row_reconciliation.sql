SELECT service_type,
       count(source_file) AS raw_rows,
       count(*) FILTER (NOT accepted) AS route_rejected,
       count(*) FILTER (entries = 0) AS code_lost,
       CAST(coalesce(sum(entries - 1) FILTER (entries > 1), 0) AS BIGINT) AS code_added,
       (SELECT count(*) FROM warehouse_rows AS kept WHERE kept.service_type = services.service_type) AS warehouse_rows
FROM services
LEFT JOIN (
    SELECT *, CASE WHEN service_type = 'subway' THEN (SELECT count(*) FROM code_list WHERE code = cause) END AS entries
    FROM feed_rows
) USING (service_type)
GROUP BY service_type
