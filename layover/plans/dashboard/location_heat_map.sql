SELECT *,
       rank() OVER (ORDER BY delay_minutes DESC) AS rank,
       sum(delay_minutes) OVER (ORDER BY delay_minutes DESC) / nullif(sum(delay_minutes) OVER (), 0) AS cumulative_share
FROM (
    SELECT place || ', Toronto' AS Location,
           count(*) FILTER (service_type = 'bus') AS bus_incidents,
           count(*) FILTER (service_type = 'streetcar') AS streetcar_incidents,
           CAST(coalesce(sum(delay) FILTER (delay > 0), 0) AS BIGINT) AS delay_minutes
    FROM road_rows
    WHERE place IS NOT NULL
    GROUP BY place
)
