SELECT date AS "Date", time_text AS "Time", day_name AS "Day", place || ', Toronto' AS Location,
       cause AS Incident, delay AS "Min Delay", gap AS "Min Gap", direction AS Direction, service_type
FROM road_rows
