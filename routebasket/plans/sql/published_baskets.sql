SELECT run_date, string_agg(producto, '-' ORDER BY line_no) AS basket
FROM dated_orders
GROUP BY run_date, compania, cliente
