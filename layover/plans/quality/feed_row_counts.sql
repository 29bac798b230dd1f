SELECT service_type, count(source_file) AS row_count
FROM services LEFT JOIN feed_rows USING (service_type)
GROUP BY service_type
