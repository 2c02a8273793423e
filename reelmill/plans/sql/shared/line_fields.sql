-- The unquoted fields of each data line of an accepted file; null if its quoting is broken.
SELECT feed, file_name, line_no,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM csv_lines JOIN file_headers USING (feed, file_name)
WHERE found = expected AND line_no > 1 AND line_text <> ''
