SELECT service_type, route, count(*) AS incidents, usual_headway,
       count(*) FILTER (gap >= 2 * usual_headway) AS doubled_gaps,
       avg(gap) / usual_headway AS mean_stretch
FROM (
    SELECT *, median(gap - delay) OVER (PARTITION BY service_type, route) AS usual_headway
    FROM road_rows
    WHERE route IS NOT NULL AND delay > 0 AND gap > delay
)
GROUP BY service_type, route, usual_headway
