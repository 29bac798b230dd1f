WITH months AS (
    SELECT service_type, month,
           count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, avg(delay) AS avg_delay
    FROM warehouse_rows
    WHERE date IS NOT NULL
    GROUP BY service_type, month
)
SELECT months.*, months.delay_minutes - earlier.delay_minutes AS minutes_change
FROM months
LEFT JOIN months AS earlier
    ON earlier.service_type = months.service_type AND earlier.month + INTERVAL 1 MONTH = months.month
