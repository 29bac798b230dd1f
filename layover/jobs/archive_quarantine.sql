SELECT archive, source_file, line_no, reason, line_text
FROM judged_lines
WHERE reason IS NOT NULL
