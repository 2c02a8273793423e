WITH sizes AS (
    SELECT feed, file_name,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS n_data_lines,
           count(*) FILTER (line_no > 1 AND line_text = '') AS n_empty_lines
    FROM csv_lines
    GROUP BY feed, file_name
)
SELECT feed, file_name,
       CASE WHEN found = expected THEN 'ok'
            WHEN list_sort(string_split(found, ',')) = list_sort(string_split(expected, ',')) THEN 'reordered'
            ELSE 'unknown' END AS status,
       n_data_lines, n_empty_lines
FROM sizes LEFT JOIN file_headers USING (feed, file_name)
