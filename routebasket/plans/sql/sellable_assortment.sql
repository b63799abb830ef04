SELECT DISTINCT 'MX|0030|' || customer_code AS customer_id, sku
FROM customer_assortment
SEMI JOIN active_skus USING (sku)
ANTI JOIN blocked_skus USING (sku)
WHERE company = 30
