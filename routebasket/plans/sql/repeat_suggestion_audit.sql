SELECT customer_id, sku, run_date, lag(run_date) OVER pair AS previous_run,
  (run_no - lag(run_no) OVER pair)::INT AS runs_between, (run_date - lag(run_date) OVER pair)::INT AS days_between
FROM (SELECT DISTINCT customer_id, sku, run_date, dense_rank() OVER (ORDER BY run_date) AS run_no FROM dated_orders)
WINDOW pair AS (PARTITION BY customer_id, sku ORDER BY run_date)
QUALIFY runs_between <= 14
