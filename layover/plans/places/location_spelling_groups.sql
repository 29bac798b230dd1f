WITH RECURSIVE places AS MATERIALIZED (
    SELECT place, count(*) AS reports, row_number() OVER (ORDER BY count(*) DESC, place) AS position
    FROM reports
    WHERE place IS NOT NULL
    GROUP BY place
),
-- Two texts are one edit apart if they agree around a hole, which is one character or none.
holes AS MATERIALIZED (
    SELECT position, cut, md5_number(left(text, cut) || substr(text, cut + 1 + unnest([0, 1]))) AS rest
    FROM (
        SELECT position, lower(place) AS text, unnest(generate_series(0, length(place))) AS cut
        FROM places
        WHERE length(place) >= 8
    )
),
links AS MATERIALIZED (
    SELECT DISTINCT here.position, there.position AS other FROM holes AS here JOIN holes AS there USING (cut, rest)
),
reachable(position, origin) AS (
    SELECT position, position FROM places
    UNION
    SELECT other, origin FROM reachable JOIN links USING (position) WHERE origin < other
)
SELECT places.place, places.reports, usual.place AS usual_place, count(*) OVER (PARTITION BY origin) AS group_size
FROM places
JOIN (SELECT position, min(origin) AS origin FROM reachable GROUP BY position) USING (position)
JOIN places AS usual ON usual.position = origin
