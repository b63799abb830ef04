WITH stages (stage_no, stage) AS (
  VALUES (0, 'candidates'), (1, 'route'), (2, 'assortment'), (3, 'stock'),
    (4, 'inactive'), (5, 'suggested'), (6, 'bought')
), fates AS (
  SELECT customer_id, sku, coalesce(stage_no, 7) AS dropped_at
  FROM screen_candidates
  LEFT JOIN stages ON stage = dropped_by
)
SELECT stage_no, stage, count(sku) AS candidates, count(DISTINCT customer_id) AS customers, count(DISTINCT sku) AS skus,
  candidates / nullif(customers, 0) AS skus_per_customer
FROM stages
LEFT JOIN fates ON dropped_at > stage_no
GROUP BY stage_no, stage
