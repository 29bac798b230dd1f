WITH old_rows AS (
    SELECT * EXCLUDE (row_index, published_at) FROM bus_feed SEMI JOIN latest_editions USING (source_file)
),
new_rows AS (
    SELECT * EXCLUDE (row_index, published_at)
    FROM bus_reissue SEMI JOIN latest_editions USING (source_file, published_at)
),
incidents AS (
    SELECT source_file, count(*) FILTER (sign = 1) AS gained, count(*) FILTER (sign = -1) AS lost,
           sum(CAST(sign AS BIGINT) * TRY_CAST(min_delay AS INTEGER)) AS minutes
    FROM (
        SELECT *, 1 AS sign FROM (FROM new_rows EXCEPT ALL FROM old_rows)
        UNION ALL
        SELECT *, -1 FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    )
    GROUP BY source_file, report_date, time_text, route_text, location_text
)
SELECT source_file,
       (SELECT count(*) FROM old_rows WHERE source_file = edition.source_file) AS rows_before,
       (SELECT count(*) FROM new_rows WHERE source_file = edition.source_file) AS rows_after,
       CAST(coalesce(sum(gained - least(gained, lost)), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(lost - least(gained, lost)), 0) AS BIGINT) AS withdrawn,
       CAST(coalesce(sum(least(gained, lost)), 0) AS BIGINT) AS corrected,
       CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes_change
FROM latest_editions AS edition LEFT JOIN incidents USING (source_file)
GROUP BY source_file
