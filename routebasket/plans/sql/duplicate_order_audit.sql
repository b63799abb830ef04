SELECT file_name, compania, cliente, count(*) AS order_lines, count(DISTINCT producto) AS products,
  order_lines = products AS clean
FROM order_history
GROUP BY file_name, compania, cliente
