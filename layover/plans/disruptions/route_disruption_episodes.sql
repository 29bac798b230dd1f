SELECT service_type, route, min(moment) AS started_at, max(moment) AS ended_at,
       count(*) AS incidents, CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes,
       count(DISTINCT place) AS places
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY service_type, route ORDER BY moment) AS episode
    FROM (
        SELECT *, moment > lag(moment) OVER (PARTITION BY service_type, route ORDER BY moment) + INTERVAL 30 MINUTE AS after_pause
        FROM road_rows
        WHERE moment IS NOT NULL AND route IS NOT NULL
    )
)
GROUP BY service_type, route, episode
