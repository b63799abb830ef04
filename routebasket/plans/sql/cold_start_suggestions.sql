SELECT customer_id,
  row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, sku)::INT AS pick_rank, sku, buyers
FROM due_customers d
ANTI JOIN enrich_sales USING (customer_id)
JOIN (
  SELECT route, sku, count(DISTINCT customer_id) AS buyers
  FROM enrich_sales
  WHERE sale_date > DATE '2024-05-02'
  GROUP BY ALL
) s USING (route)
WHERE sku IN (FROM active_skus)
  AND EXISTS (FROM customer_assortment a WHERE company = 30 AND a.customer_code = d.customer_code AND a.sku = s.sku)
QUALIFY pick_rank <= CASE segment WHEN 'BLINDAR' THEN 1 WHEN 'MANTENER' THEN 2 WHEN 'DESARROLLAR' THEN 3 ELSE 4 END
