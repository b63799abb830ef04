SELECT route, customer_code, sku, count(DISTINCT sale_date)::INT AS frequency
FROM company_lines
WHERE route IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
