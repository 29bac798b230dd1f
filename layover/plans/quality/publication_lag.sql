SELECT service_type, month, lag_months, count(*) AS reports, max(share) AS complete_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY service_type, month ORDER BY lag_months) AS share
    FROM (
        SELECT service_type, month, CAST(date_diff('month', month, published_at) AS INTEGER) AS lag_months
        FROM reports
        WHERE date IS NOT NULL
    )
)
GROUP BY service_type, month, lag_months
