SELECT customer_id, sku, count(DISTINCT run_date)::INT AS runs, max(run_date) AS last_run
FROM (
  SELECT * FROM load_order_history
  WHERE run_date <= (FROM run_day)
  QUALIFY dense_rank() OVER (ORDER BY run_date DESC) <= 14
)
GROUP BY ALL
