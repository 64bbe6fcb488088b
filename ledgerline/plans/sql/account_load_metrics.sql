WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn
        FROM (SELECT regexp_replace(source_system, '^\s+|\s+$', '', 'g') AS source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id,
                     regexp_replace(company, '^\s+|\s+$', '', 'g') AS company, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, regexp_replace(customer_type, '^\s+|\s+$', '', 'g') AS customer_type, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, regexp_replace(state, '^\s+|\s+$', '', 'g') AS state, regexp_replace(postal_code, '^\s+|\s+$', '', 'g') AS postal_code, regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, regexp_replace(credit_limit, '^\s+|\s+$', '', 'g') AS credit_limit, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS phone, regexp_replace(created_on, '^\s+|\s+$', '', 'g') AS created_on, regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g') AS parent_customer_id, regexp_replace(is_active, '^\s+|\s+$', '', 'g') AS is_active, _modified, _deleted FROM accounts_raw WHERE _modified < TIMESTAMPTZ '2025-01-01 00:00:00+00')) WHERE rn = 1),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn
        FROM (SELECT regexp_replace(source_system, '^\s+|\s+$', '', 'g') AS source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id,
                     regexp_replace(company, '^\s+|\s+$', '', 'g') AS company, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, regexp_replace(customer_type, '^\s+|\s+$', '', 'g') AS customer_type, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, regexp_replace(state, '^\s+|\s+$', '', 'g') AS state, regexp_replace(postal_code, '^\s+|\s+$', '', 'g') AS postal_code, regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, regexp_replace(credit_limit, '^\s+|\s+$', '', 'g') AS credit_limit, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS phone, regexp_replace(created_on, '^\s+|\s+$', '', 'g') AS created_on, regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g') AS parent_customer_id, regexp_replace(is_active, '^\s+|\s+$', '', 'g') AS is_active, _modified, _deleted FROM accounts_raw )) WHERE rn = 1),
j AS (SELECT coalesce(n.source_system, o.source_system) AS source_system,
             CASE WHEN o.customer_id IS NULL THEN 'inserted'
                  WHEN NOT o._deleted AND (n.customer_id IS NULL OR n._deleted) THEN 'deleted'
                  WHEN n.customer_id IS NOT NULL AND o.company IS NOT DISTINCT FROM n.company AND o.customer_name IS NOT DISTINCT FROM n.customer_name AND o.customer_type IS NOT DISTINCT FROM n.customer_type AND o.address IS NOT DISTINCT FROM n.address AND o.city IS NOT DISTINCT FROM n.city AND o.state IS NOT DISTINCT FROM n.state AND o.postal_code IS NOT DISTINCT FROM n.postal_code AND o.country IS NOT DISTINCT FROM n.country AND o.credit_limit IS NOT DISTINCT FROM n.credit_limit AND o.phone IS NOT DISTINCT FROM n.phone AND o.created_on IS NOT DISTINCT FROM n.created_on AND o.parent_customer_id IS NOT DISTINCT FROM n.parent_customer_id AND o.is_active IS NOT DISTINCT FROM n.is_active AND o._modified IS NOT DISTINCT FROM n._modified AND o._deleted IS NOT DISTINCT FROM n._deleted THEN 'unchanged'
                  WHEN n.customer_id IS NOT NULL AND NOT n._deleted THEN 'updated' END AS kind
      FROM o FULL OUTER JOIN n ON o.source_system = n.source_system AND o.customer_id = n.customer_id)
SELECT source_system, count(*) FILTER (WHERE kind = 'inserted') AS inserted, count(*) FILTER (WHERE kind = 'updated') AS updated,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM j GROUP BY 1
