SELECT customer_id, sku, count(DISTINCT run_date)::INT AS runs, max(run_date) AS last_run,
  list_reverse_sort(list(DISTINCT run_date))[2] AS previous_run
FROM dated_orders
GROUP BY ALL
