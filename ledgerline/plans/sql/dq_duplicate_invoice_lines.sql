SELECT invoice_id, line_no, _modified, quantity, count(*) OVER (PARTITION BY invoice_id, line_no) AS dup_count
FROM invoice_lines QUALIFY dup_count > 1
