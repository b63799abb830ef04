SELECT *, row_number() OVER (ORDER BY customers DESC, route)::INT AS size_rank
FROM (
  SELECT route, count(*) AS line_count, count(DISTINCT customer_code) AS customers, count(DISTINCT sku) AS skus,
    CASE WHEN skus >= 10 THEN route::VARCHAR ELSE 'pool' END AS model_group
  FROM company_lines
  WHERE route IS NOT NULL
  GROUP BY route
)
