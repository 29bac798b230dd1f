SELECT place, period_start, count(*) AS incidents, CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes
FROM (
    SELECT place, delay, moment - to_minutes(minute(moment) % 15 + unnest([0, 15, 30, 45])) AS period_start
    FROM reports
    WHERE moment IS NOT NULL AND place IS NOT NULL
)
GROUP BY place, period_start
HAVING count(*) >= 3
