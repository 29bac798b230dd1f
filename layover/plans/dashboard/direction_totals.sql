SELECT service_type,
       CASE WHEN regexp_full_match(letters, '[NSEW]B?|BW?') THEN letters[1] ELSE 'unknown' END AS heading,
       count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, avg(delay) AS avg_delay
FROM (SELECT *, upper(replace(replace(direction, ' ', ''), '/', '')) AS letters FROM warehouse_rows)
GROUP BY ALL
