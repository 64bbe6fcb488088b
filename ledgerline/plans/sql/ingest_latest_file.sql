WITH s AS (SELECT *, try_strptime(regexp_extract(batch_file, '(^|[^0-9])([0-9]{14})([^0-9]|$)', 2), '%Y%m%d%H%M%S') AS stamp
           FROM order_batches)
SELECT batch_file, line_no, line FROM s WHERE stamp = (SELECT max(stamp) FROM s)
