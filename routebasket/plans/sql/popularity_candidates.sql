WITH dated AS (SELECT * FROM prepare_due_sales WHERE sale_date IS NOT NULL)
SELECT customer_id, sku, model_group, score,
  row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, sku)::INT AS model_rank
FROM (SELECT DISTINCT customer_id, model_group FROM dated)
JOIN (SELECT model_group, sku, count(DISTINCT customer_id)::DOUBLE AS score FROM dated GROUP BY ALL) USING (model_group)
