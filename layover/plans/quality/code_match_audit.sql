SELECT coalesce(listed.code, used.cause) AS code,
       coalesce(entries, 0) AS list_entries,
       coalesce(uses, 0) AS feed_rows,
       coalesce(entries * uses, 0) AS warehouse_rows,
       CAST(minutes AS BIGINT) AS delay_minutes,
       CASE WHEN entries IS NULL THEN 'unknown' WHEN uses IS NULL THEN 'unused'
            WHEN entries > 1 THEN 'ambiguous' ELSE 'ok' END AS status
FROM (SELECT code, count(*) AS entries FROM code_list GROUP BY code) AS listed
FULL JOIN (SELECT cause, count(*) AS uses, sum(delay) AS minutes FROM subway_rows GROUP BY cause) AS used
    ON listed.code = used.cause
