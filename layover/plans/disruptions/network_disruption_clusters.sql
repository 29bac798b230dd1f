WITH RECURSIVE timed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY moment, service_type, source_file, row_index) AS position
    FROM road_rows
    WHERE moment IS NOT NULL AND route IS NOT NULL
),
ties AS (SELECT position, moment, date, unnest(['on ' || service_type || route, 'at ' || place]) AS tie FROM timed),
links AS MATERIALIZED (
    SELECT here.position, there.position AS other
    FROM (SELECT *, unnest([date - 1, date, date + 1]) AS nearby_date FROM ties) AS here
    JOIN ties AS there ON here.tie = there.tie AND here.nearby_date = there.date
    WHERE abs(date_diff('minute', here.moment, there.moment)) <= 10
),
reachable(position, origin) AS (
    SELECT position, position FROM timed
    UNION
    SELECT other, origin FROM reachable JOIN links USING (position) WHERE origin < other
)
SELECT arg_min(service_type, position) AS service_type,
       arg_min(source_file, position) AS source_file,
       arg_min(row_index, position) AS row_index,
       min(moment) AS started_at, max(moment) AS ended_at,
       count(*) AS incidents,
       count(DISTINCT service_type || route) AS routes,
       CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes
FROM timed JOIN (SELECT position, min(origin) AS cluster FROM reachable GROUP BY position) USING (position)
GROUP BY cluster
HAVING routes >= 2
