SELECT customer_id, route, segment, sku, sale_date, cases, net_amount FROM prepare_due_sales
