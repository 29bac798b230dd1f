WITH donors AS (SELECT * FROM road_rows WHERE delay >= 0)
SELECT service_type, source_file, row_index,
       coalesce(on_route, of_cause, of_service) AS filled_delay,
       CASE WHEN on_route IS NOT NULL THEN 'route_incident' WHEN of_cause IS NOT NULL THEN 'incident'
            WHEN of_service IS NOT NULL THEN 'service' ELSE 'none' END AS basis
FROM road_rows
LEFT JOIN (SELECT service_type, route, cause, median(delay) AS on_route FROM donors GROUP BY ALL)
    USING (service_type, route, cause)
LEFT JOIN (SELECT service_type, cause, median(delay) AS of_cause FROM donors GROUP BY ALL) USING (service_type, cause)
LEFT JOIN (SELECT service_type, median(delay) AS of_service FROM donors GROUP BY ALL) USING (service_type)
WHERE delay IS NULL
