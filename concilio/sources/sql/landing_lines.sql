-- Every non-empty line below the header of a current file, split into cells, with the header's tidied names.
WITH texts AS (
    SELECT folder, file_id, file_name, CASE folder WHEN 'listings' THEN 3 WHEN 'weekly' THEN 4 ELSE 1 END AS header_no,
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n|\r$') AS lines
    FROM current_landing_files
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM texts
), split AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda cell:
               nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')) AS cells
    FROM numbered
)
SELECT body.folder, file_id, body.file_name, body.line_no, body.cells,
       list_transform(head.cells, lambda cell: lower(trim(cell))) AS names,
       len(body.cells) = len(head.cells) AS is_record
FROM split AS body
JOIN split AS head USING (file_id)
WHERE head.line_no = head.header_no AND body.line_no > head.line_no AND body.line != ''
