WITH cells AS (
    SELECT 'Incident' AS name, cause AS value, service_type FROM road_rows
    UNION ALL
    SELECT 'Location', place, service_type FROM road_rows
),
bus AS (SELECT name, value FROM cells WHERE service_type = 'bus'),
streetcar AS (SELECT name, value FROM cells WHERE service_type = 'streetcar'),
more_on_bus AS (SELECT DISTINCT * FROM (FROM bus EXCEPT ALL FROM streetcar)),
more_on_streetcar AS (SELECT DISTINCT * FROM (FROM streetcar EXCEPT ALL FROM bus))
SELECT column_name,
       (SELECT count(*) FROM more_on_bus WHERE name = column_name) AS bus_surplus,
       (SELECT count(*) FROM more_on_streetcar WHERE name = column_name) AS streetcar_surplus,
       (SELECT count(*) FROM (FROM more_on_bus UNION ALL FROM more_on_streetcar) WHERE name = column_name) AS uncommon_values,
       (SELECT count(*) FROM (FROM bus INTERSECT FROM streetcar) WHERE name = column_name) AS common_values
FROM (VALUES ('Incident'), ('Location')) AS compared(column_name)
