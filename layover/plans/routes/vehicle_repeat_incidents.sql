WITH timed AS (SELECT * FROM reports WHERE moment IS NOT NULL AND vehicle <> 0)
SELECT service_type, vehicle,
       count(*) AS incidents,
       date_diff('minute', min(moment), max(moment)) / 60 / nullif(count(*) - 1, 0) AS mean_hours_between,
       count(*) FILTER (came_back) AS comebacks
FROM (
    SELECT *, EXISTS (
        FROM timed AS earlier
        WHERE earlier.service_type = timed.service_type AND earlier.vehicle = timed.vehicle
          AND earlier.cause = timed.cause
          AND earlier.moment < timed.moment AND earlier.moment >= timed.moment - INTERVAL 168 HOUR
    ) AS came_back
    FROM timed
)
GROUP BY service_type, vehicle
