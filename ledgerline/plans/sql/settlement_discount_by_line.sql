WITH l AS (SELECT DISTINCT l.* FROM invoice_lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted
           QUALIFY l._modified = max(l._modified) OVER (PARTITION BY l.invoice_id, l.line_no)),
x AS (SELECT l.invoice_id, l.line_no, l.line_amount, sign(settlement_discount) AS s, CAST(round(abs(settlement_discount), 2) * 100 AS HUGEINT) AS cents,
             CASE WHEN settlement_discount <> 0 AND sign(line_amount) = sign(settlement_discount) THEN CAST(abs(line_amount) * 10000000 AS HUGEINT) END AS weight
      FROM l JOIN invoice_headers h USING (invoice_id)),
y AS (SELECT *, cents * weight // sum(weight) OVER (PARTITION BY invoice_id) AS cut, cents * weight % sum(weight) OVER (PARTITION BY invoice_id) AS lost FROM x),
z AS (SELECT *, cents - sum(cut) OVER (PARTITION BY invoice_id) AS remainder,
             row_number() OVER (PARTITION BY invoice_id ORDER BY lost DESC NULLS LAST, line_no) AS place FROM y)
SELECT invoice_id, line_no, line_amount, coalesce(s * (cut + (place <= remainder)::int) / 100.0, 0) AS discount FROM z
