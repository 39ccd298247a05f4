-- One row per field of each well-formed record in csv_lines, read as text, as a day and as a number.
WITH split_lines AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM (SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS line FROM csv_lines)
    WHERE line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
), cells AS (
    SELECT l.file_id, l.line_no, unnest(h.fields) AS name, unnest(l.fields) AS field
    FROM split_lines l JOIN split_lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND len(l.fields) = len(h.fields)
)
SELECT file_id, line_no, name, if(field IN ('', 'inf'), NULL, field) AS as_text,
    if(regexp_matches(field, '^\d{4}-\d\d-\d\d') AND field NOT LIKE '0000%', try_cast(field[:10] AS DATE), NULL)
        AS as_day,
    if(
        regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(field AS DOUBLE)),
        try_cast(field AS DOUBLE),
        NULL
    ) AS as_number
FROM cells
