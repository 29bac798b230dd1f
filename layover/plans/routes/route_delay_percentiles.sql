SELECT service_type, route, year, incidents,
       delays[(50 * incidents + 99) // 100] AS p50,
       delays[(90 * incidents + 99) // 100] AS p90,
       delays[(99 * incidents + 99) // 100] AS p99
FROM (
    SELECT service_type, route, CAST(year(date) AS INTEGER) AS year,
           count(*) AS incidents, list(delay ORDER BY delay) AS delays
    FROM road_rows
    WHERE date IS NOT NULL AND route IS NOT NULL AND delay > 0
    GROUP BY ALL
)
