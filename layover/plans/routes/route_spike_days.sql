WITH days AS (
    SELECT service_type, route, date AS day, count(*) AS incidents, CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes,
           min(date) OVER (PARTITION BY service_type, route) AS first_day
    FROM road_rows
    WHERE date IS NOT NULL AND route IS NOT NULL
    GROUP BY service_type, route, date
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.incidents), 0) FROM days AS earlier
        WHERE earlier.service_type = days.service_type AND earlier.route = days.route
          AND earlier.day BETWEEN days.day - 28 AND days.day - 1
    ) AS four_weeks
    FROM days
    WHERE incidents >= 5 AND day - first_day >= 28
)
SELECT service_type, route, day, incidents, four_weeks / 28 AS baseline, delay_minutes
FROM compared
WHERE incidents * 28 > 3 * four_weeks
