SELECT customer_id, category,
  max(sku) FILTER (rule_set = 'current') AS current_sku,
  max(category_rank) FILTER (rule_set = 'current') AS current_rank,
  max(sku) FILTER (rule_set = 'file') AS older_sku,
  max(category_rank) FILTER (rule_set = 'file') AS older_rank,
  CASE
    WHEN older_sku IS NULL THEN 'only_current' WHEN current_sku IS NULL THEN 'only_older'
    WHEN current_sku = older_sku THEN 'same_sku' ELSE 'other_sku'
  END AS outcome
FROM picks_by_variant
WHERE rule_set IN ('current', 'file')
GROUP BY customer_id, category
