SELECT source_file,
       coalesce(array_to_string(list_filter(declared, lambda name: name NOT IN headings), ','), '') AS missing,
       coalesce(array_to_string(list_filter(names, lambda name: name IN other_names), ','), '') AS aliases,
       coalesce(array_to_string(list_filter(names, lambda name: NOT list_contains(declared || other_names, name)), ','), '') AS extra,
       headings = declared AS same_layout,
       data_lines
FROM (
    SELECT *,
           ['Date', 'Route', 'Time', 'Day', 'Location', 'Incident', 'Min Delay', 'Min Gap', 'Direction', 'Vehicle'] AS declared,
           ['Report Date', 'Line', 'Bound'] AS other_names
    FROM csv_headers
)
