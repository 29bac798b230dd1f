WITH delays AS (
    SELECT place, delay, moment, moment + to_minutes(delay) AS until
    FROM subway_rows
    WHERE place IS NOT NULL AND moment IS NOT NULL AND delay > 0
),
stretches AS (
    SELECT place,
           sum(sum(change)) OVER (PARTITION BY place ORDER BY moment) AS under_way,
           date_diff('minute', moment, lead(moment) OVER (PARTITION BY place ORDER BY moment)) AS length
    FROM (SELECT place, moment, 1 AS change FROM delays UNION ALL SELECT place, until, -1 FROM delays)
    GROUP BY place, moment
)
SELECT place AS Station, incidents, reported_minutes,
       CAST(sum(length) FILTER (under_way > 0) AS BIGINT) AS disrupted_minutes,
       CAST(max(under_way) AS BIGINT) AS peak_concurrent
FROM stretches
JOIN (SELECT place, count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS reported_minutes FROM delays GROUP BY place) USING (place)
GROUP BY place, incidents, reported_minutes
