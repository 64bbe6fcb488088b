WITH x AS (SELECT source_system, regexp_replace(replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '-', ''), '\.0$', '') AS id_norm,
                  lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) AS name_norm, customer_id, customer_name, _modified FROM accounts_raw)
SELECT source_system, id_norm, name_norm, max(_modified) AS _modified FROM x GROUP BY ALL
