SELECT route, month,
       count(*) FILTER (sign = 1) AS incidents,
       CAST(coalesce(sum(delay) FILTER (sign = 1), 0) AS BIGINT) AS delay_minutes,
       CAST(sum(sign) AS BIGINT) AS incidents_change,
       CAST(coalesce(sum(sign * CAST(delay AS BIGINT)), 0) AS BIGINT) AS minutes_change
FROM (SELECT *, 1 AS sign FROM refreshed_rows UNION ALL SELECT *, -1 FROM road_rows)
WHERE service_type = 'bus'
GROUP BY route, month
