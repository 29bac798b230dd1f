WITH RECURSIVE observed AS MATERIALIZED (
    SELECT [service_type || ' ' || route, cause, CAST(hour AS VARCHAR)] AS levels,
           ln(delay) - avg(ln(delay)) OVER () AS y
    FROM road_rows
    WHERE delay > 0 AND hour IS NOT NULL AND route IS NOT NULL AND cause IS NOT NULL
),
-- Each row carries the effects of its three levels; each turn refits one of the three.
turns(turn, levels, y, effects) AS (
    SELECT 0, levels, y, CAST([0, 0, 0] AS DOUBLE[]) FROM observed
    UNION ALL
    SELECT turn + 1, levels, y,
           list_transform([1, 2, 3], lambda i: CASE WHEN i = turn % 3 + 1 THEN refitted ELSE effects[i] END)
    FROM (
        SELECT *, avg(y - list_sum(effects) + effects[turn % 3 + 1]) OVER (PARTITION BY levels[turn % 3 + 1]) AS refitted
        FROM turns
        WHERE turn < 30
    )
)
SELECT factor, level, count(*) AS incidents, exp(max(effect)) AS multiplier
FROM (
    SELECT unnest(['route', 'incident', 'hour']) AS factor, unnest(levels) AS level, unnest(effects) AS effect
    FROM turns
    WHERE turn = 30
)
GROUP BY factor, level
