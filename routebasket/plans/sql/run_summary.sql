WITH shares AS (
  SELECT sum(n) OVER (ORDER BY n DESC ROWS UNBOUNDED PRECEDING) AS covered, sum(n) OVER () AS everyone
  FROM (SELECT count(*) AS n FROM picked_baskets GROUP BY sku_basket)
)
SELECT DATE '2024-05-17' AS target_date, count(*) AS order_lines, count(DISTINCT customer_id) AS customers,
  count(DISTINCT sku) AS skus, count(DISTINCT category) AS categories,
  (SELECT count(DISTINCT category_basket) FROM picked_baskets) AS category_baskets,
  (SELECT count(*) FROM shares) AS sku_baskets,
  (SELECT count(*) FROM shares WHERE covered * 5 <= everyone * 4) AS sku_baskets_80
FROM apply_rules
