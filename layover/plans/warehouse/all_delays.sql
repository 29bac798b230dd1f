SELECT date AS "Date", time_text AS "Time", day_name AS "Day", delay AS "Min Delay", gap AS "Min Gap",
       direction AS Direction, service_type
FROM warehouse_rows
