SELECT branch, list(sku ORDER BY sku) AS all_skus, coalesce(list(sku ORDER BY sku) FILTER (fresh), []) AS recent_skus
FROM (
  SELECT branch, sku,
    list_has_any(
      list_reverse_sort(list_distinct(list(sale_date)))[:3], [DATE '2024-05-13', DATE '2024-05-14', DATE '2024-05-15']
    ) AS fresh
  FROM product_lines
  WHERE branch IS NOT NULL
  GROUP BY branch, sku
)
GROUP BY branch
