SELECT CAST(row_number() OVER (ORDER BY delay_minutes DESC NULLS LAST, Location) AS INTEGER) AS rank, *
FROM (
    SELECT place || ', Toronto' AS Location, count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes
    FROM road_rows
    WHERE place IS NOT NULL
    GROUP BY place
)
QUALIFY rank <= 10
