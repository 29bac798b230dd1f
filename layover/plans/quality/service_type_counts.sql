SELECT service_type, count(*) AS row_count
FROM road_rows
GROUP BY service_type
