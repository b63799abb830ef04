SELECT DATE '2024-05-17' AS run_date, basket, customers, (row_number() OVER ranked)::INT AS basket_rank,
  customers / sum(customers) OVER () AS share,
  sum(customers) OVER ranked / sum(customers) OVER () AS running_share,
  5 * sum(customers) OVER ranked <= 4 * sum(customers) OVER () AS within_80
FROM (SELECT sku_basket AS basket, count(*) AS customers FROM picked_baskets GROUP BY ALL)
WINDOW ranked AS (ORDER BY customers DESC, basket)
