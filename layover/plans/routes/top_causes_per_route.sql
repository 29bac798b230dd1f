SELECT service_type, route,
       CAST(row_number() OVER (PARTITION BY service_type, route ORDER BY delay_minutes DESC, cause) AS INTEGER) AS rank,
       cause AS Incident, incidents, delay_minutes,
       (incidents / sum(incidents) OVER (PARTITION BY service_type, route))
           / (sum(incidents) OVER (PARTITION BY service_type, cause) / sum(incidents) OVER (PARTITION BY service_type)) AS lift
FROM (
    SELECT service_type, route, cause, count(*) AS incidents, CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes
    FROM road_rows
    WHERE route IS NOT NULL AND cause IS NOT NULL
    GROUP BY service_type, route, cause
)
QUALIFY rank <= 3
