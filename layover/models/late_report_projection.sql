WITH dated AS (
    SELECT service_type, month, date_diff('month', date, published_at) AS lag,
           date_diff('month', date, max(published_at) OVER (PARTITION BY service_type)) AS age
    FROM reports
    WHERE date IS NOT NULL
),
factors AS (
    SELECT service_type, step, count(*) / nullif(count(*) FILTER (lag < step), 0) AS factor
    FROM (SELECT DISTINCT service_type, lag AS step FROM dated) JOIN dated USING (service_type)
    WHERE lag <= step AND age >= step
    GROUP BY ALL
),
months AS (SELECT service_type, month, age, count(*) AS reports FROM dated GROUP BY ALL)
SELECT months.service_type, month, CAST(age AS INTEGER) AS age_months, reports,
       CASE WHEN count(step) = count(factor) THEN reports * coalesce(product(factor), 1) END AS expected_reports
FROM months LEFT JOIN factors ON factors.service_type = months.service_type AND step > age
GROUP BY months.service_type, month, age, reports
