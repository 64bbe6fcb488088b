WITH newest AS (
    SELECT source_system, regexp_replace(trim(customer_id), '\.0$', '') AS customer_id,
           regexp_replace(trim(parent_customer_id), '\.0$', '') AS parent_customer_id
    FROM accounts_raw
    QUALIFY row_number() OVER (PARTITION BY source_system, regexp_replace(trim(customer_id), '\.0$', '') ORDER BY _modified DESC) = 1),
hashed AS (SELECT *, sha256(source_system || '||' || customer_id) AS _id FROM newest)
SELECT h._id, lower(h.source_system) || '-' || row_number() OVER (PARTITION BY h.source_system ORDER BY h._id) AS old_id,
       coalesce(p._id, '0') AS parent_id
FROM hashed h LEFT JOIN hashed p ON p.source_system = h.source_system AND p.customer_id = h.parent_customer_id
UNION ALL SELECT '0', '0', '0'
