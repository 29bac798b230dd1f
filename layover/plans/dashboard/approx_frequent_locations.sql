SELECT place, count(*) AS incidents, CAST(sum(count(*)) OVER () AS BIGINT) AS total_reports
FROM reports
WHERE place IS NOT NULL
GROUP BY place
QUALIFY incidents * 500 >= total_reports
