SELECT *, coalesce(file_year = year, false) AS year_matches
FROM (
    SELECT depot, service_type, year, link_no,
           CASE WHEN url LIKE '%resource/%/download/%'
                THEN split_part(url[instr(url, 'resource/') + 9:], '/download/', 1) END AS resource_id,
           TRY_CAST(regexp_extract(string_split(url, '/')[-1], '-data-([0-9]{4})', 1) AS INTEGER) AS file_year
    FROM (SELECT depot, service_type, link_no, url, unnest([2022, 2023]) AS year FROM workbooks)
    WHERE contains(url, CAST(year AS VARCHAR))
    QUALIFY link_no = min(link_no) OVER (PARTITION BY depot, service_type, year)
)
