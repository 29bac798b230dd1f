SELECT coalesce(service, 'all') AS service_type,
       coalesce(digits, 'all') AS year,
       coalesce(band, 'all') AS delay_band,
       count(*) AS incidents,
       CAST(sum(delay) AS BIGINT) AS delay_minutes,
       count(DISTINCT date) AS active_days
FROM (
    SELECT service_type AS service, date, delay,
           coalesce(CAST(year(date) AS VARCHAR), 'unknown') AS digits,
           CASE WHEN delay IS NULL OR delay < 0 THEN 'unknown' WHEN delay = 0 THEN '0'
                WHEN delay < 10 THEN '1-9' WHEN delay < 30 THEN '10-29' ELSE '30+' END AS band
    FROM warehouse_rows
)
GROUP BY CUBE (service, digits, band)
HAVING count(*) > 0
