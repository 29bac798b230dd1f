SELECT CAST(row_number() OVER (ORDER BY delay_minutes DESC NULLS LAST, Station) AS INTEGER) AS rank, *
FROM (
    SELECT place AS Station, count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes
    FROM coded_rows
    WHERE place IS NOT NULL
    GROUP BY place
)
QUALIFY rank <= 10
