SELECT run_date, basket, customers, (row_number() OVER ranked)::INT AS basket_rank,
  customers / sum(customers) OVER whole AS share,
  sum(customers) OVER ranked / sum(customers) OVER whole AS running_share,
  5 * sum(customers) OVER ranked <= 4 * sum(customers) OVER whole AS within_80
FROM (SELECT run_date, basket, count(*) AS customers FROM published_baskets GROUP BY ALL)
WINDOW whole AS (PARTITION BY run_date), ranked AS (PARTITION BY run_date ORDER BY customers DESC, basket)
