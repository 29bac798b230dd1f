SELECT date AS "Date", time_text AS "Time", day_name AS "Day", place AS Station,
       delay AS "Min Delay", gap AS "Min Gap", direction AS Direction, line_name AS Line,
       vehicle AS Train_Num, code AS Delay_Code, description AS Code_Description
FROM coded_rows
