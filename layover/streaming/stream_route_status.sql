SELECT service_type, route,
       count(*) OVER same_route AS incidents,
       CAST(sum(coalesce(delay, 0)) OVER same_route AS BIGINT) AS delay_minutes,
       moment AS last_moment, cause AS last_incident, delay AS last_delay
FROM road_rows
WHERE moment IS NOT NULL AND route IS NOT NULL
WINDOW same_route AS (PARTITION BY service_type, route)
QUALIFY row_number() OVER (same_route ORDER BY moment DESC, published_at DESC, source_file DESC, row_index DESC) = 1
