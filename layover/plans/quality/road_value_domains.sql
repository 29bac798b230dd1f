SELECT column_name, value,
       count(*) FILTER (service_type = 'bus') AS bus_rows,
       count(*) FILTER (service_type = 'streetcar') AS streetcar_rows,
       CASE WHEN count(DISTINCT service_type) = 2 THEN 'both' ELSE min(service_type) END AS used_by
FROM (
    SELECT 'Incident' AS column_name, cause AS value, service_type FROM road_rows
    UNION ALL
    SELECT 'Location', place, service_type FROM road_rows
)
GROUP BY column_name, value
