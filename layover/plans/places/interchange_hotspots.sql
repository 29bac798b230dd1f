SELECT name AS place,
       count(*) AS incidents,
       CAST(coalesce(sum(delay) FILTER (service_type = 'bus'), 0) AS BIGINT) AS bus_minutes,
       CAST(coalesce(sum(delay) FILTER (service_type = 'streetcar'), 0) AS BIGINT) AS streetcar_minutes,
       CAST(coalesce(sum(delay) FILTER (service_type = 'subway'), 0) AS BIGINT) AS subway_minutes,
       count(DISTINCT date) FILTER (services_that_day >= 2) AS shared_days
FROM (
    SELECT *, count(DISTINCT service_type) OVER (PARTITION BY name, date) AS services_that_day
    FROM (SELECT *, trim(place, ' ') AS name FROM reports)
    WHERE name <> ''
)
GROUP BY name
HAVING count(DISTINCT service_type) >= 2
