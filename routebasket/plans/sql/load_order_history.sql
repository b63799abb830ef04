SELECT run_date, line_no, customer_id, sku FROM dated_orders
