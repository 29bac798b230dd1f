SELECT code AS Delay_Code, description AS Code_Description,
       count(*) AS incidents, CAST(sum(delay) AS BIGINT) AS delay_minutes, avg(delay) AS avg_delay
FROM coded_rows
GROUP BY code, description
