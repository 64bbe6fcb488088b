WITH f AS (SELECT DISTINCT * FROM pos_claims), c AS (SELECT * FROM f WHERE record_type = 'CODE'),
s AS (SELECT f.*, coalesce(own.product_id, common.product_id) AS item FROM f
      LEFT JOIN c own ON own.distributor_id = f.distributor_id AND own.distributor_item_code = f.distributor_item_code AND coalesce(f.claim_date <= own.valid_to, true)
      LEFT JOIN c common ON common.distributor_id = '0' AND common.distributor_item_code = f.distributor_item_code AND coalesce(f.claim_date <= common.valid_to, true)
      WHERE f.record_type <> 'CODE'),
u AS (SELECT item_id, CASE WHEN factor > 0 THEN factor ELSE 1 END AS factor FROM uom_conversions WHERE from_uom = 'CS' AND to_uom = 'EA')
SELECT item AS product_id, date_trunc('month', claim_date)::date AS month, sum(coalesce(cases, 0)) AS cases,
       sum(coalesce(cases * coalesce(a.factor, b.factor), 0)) AS units, sum(coalesce(amount, 0)) AS amount_usd
FROM s LEFT JOIN u a ON a.item_id = item LEFT JOIN u b ON b.item_id = '0' GROUP BY 1, 2
