SELECT customer_id, sku, model_rank, category, trend_rank,
  CASE
    WHEN days_since_route_sale IS NULL OR days_since_route_sale >= 14 THEN 'route'
    WHEN NOT allowed THEN 'assortment'
    WHEN NOT stocked_by_day THEN 'stock'
    WHEN NOT active THEN 'inactive'
    WHEN suggested THEN 'suggested'
    WHEN bought THEN 'bought'
  END AS dropped_by
FROM candidate_evidence
