SELECT count(*) AS total_rows,
       count(*) FILTER (vehicle <> 0) AS nonzero_rows,
       count(*) FILTER (vehicle = 0) AS zero_rows,
       count(*) FILTER (vehicle IS NULL) AS null_rows
FROM road_rows
WHERE service_type = 'bus'
