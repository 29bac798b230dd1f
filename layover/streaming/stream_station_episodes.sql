SELECT place AS Station, min(moment) AS started_at, max(moment) AS ended_at,
       count(*) AS incidents, CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY place ORDER BY moment) AS episode
    FROM (
        SELECT *, moment > lag(moment) OVER (PARTITION BY place ORDER BY moment) + INTERVAL 30 MINUTE AS after_pause
        FROM subway_rows
        WHERE moment IS NOT NULL AND place IS NOT NULL
    )
)
GROUP BY place, episode
