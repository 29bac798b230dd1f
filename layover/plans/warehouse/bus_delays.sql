SELECT date AS "Date", route AS Bus_Route, time_text AS "Time", day_name AS "Day", place AS Location,
       cause AS Incident, delay AS "Min Delay", gap AS "Min Gap", direction AS Direction,
       vehicle AS Bus_Number
FROM road_rows
WHERE service_type = 'bus'
