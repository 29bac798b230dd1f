SELECT code AS Delay_Code, description AS Code_Description
FROM code_list
