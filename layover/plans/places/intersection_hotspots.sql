SELECT least(pieces[1], pieces[2]) AS street_a, greatest(pieces[1], pieces[2]) AS street_b,
       count(*) AS incidents, CAST(sum(coalesce(delay, 0)) AS BIGINT) AS delay_minutes,
       count(DISTINCT place) AS spellings
FROM (
    SELECT *, list_transform(
        string_split(regexp_replace(regexp_replace(lower(place), '[&/]', ' and ', 'g'), '[ \t\x{A0}]+', ' ', 'g'), ' and '),
        lambda piece: trim(piece, ' ')) AS pieces
    FROM road_rows
)
WHERE len(pieces) = 2 AND pieces[1] <> '' AND pieces[2] <> ''
GROUP BY ALL
