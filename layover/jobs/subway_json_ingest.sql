SELECT service_type, date, time_text, day_name, line, place, cause, delay, gap, direction, vehicle,
       source_file, line_no
FROM archive_reports
WHERE archive = 'json'
