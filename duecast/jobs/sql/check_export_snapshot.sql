-- uses: load_invoice_files, load_payment_files
WITH all_lines AS (FROM invoice_csv_lines UNION ALL FROM payment_csv_lines),
records AS (SELECT file_id FROM load_invoice_files UNION ALL SELECT file_id FROM load_payment_files),
counted AS (
    SELECT file_id, expected_rows,
        (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS found_rows,
        (SELECT count(*) FROM all_lines l WHERE l.file_id = f.file_id AND line_no > 1 AND line_text <> '')
            AS body_lines,
        (SELECT count(*) FROM load_invoice_files i WHERE i.file_id = f.file_id AND cleared_date IS NULL) AS undated
    FROM (SELECT file_id FROM all_lines UNION SELECT file_id FROM export_files) f LEFT JOIN export_files USING (file_id)
)
SELECT file_id, expected_rows, found_rows, body_lines - found_rows AS rejected_lines, undated AS null_cleared_dates,
    (found_rows = expected_rows AND body_lines = found_rows AND undated = 0) IS TRUE AS passed
FROM counted
