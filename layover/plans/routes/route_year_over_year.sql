WITH months AS (
    SELECT service_type, route, month, count(*) AS incidents, CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes
    FROM road_rows
    WHERE date IS NOT NULL AND route IS NOT NULL
    GROUP BY service_type, route, month
)
SELECT months.*,
       earlier.incidents AS prior_incidents,
       earlier.delay_minutes AS prior_minutes,
       months.delay_minutes / nullif(earlier.delay_minutes, 0) AS minutes_ratio
FROM months
LEFT JOIN months AS earlier
    ON earlier.service_type = months.service_type AND earlier.route = months.route
   AND earlier.month + INTERVAL 12 MONTH = months.month
