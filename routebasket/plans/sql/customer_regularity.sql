WITH months AS (
  SELECT *
  FROM (SELECT DISTINCT company, customer_code, strftime(sale_date, '%Y-%m') AS active FROM batch_rows)
  WHERE active IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, customer_code ORDER BY active DESC) <= 12
)
SELECT company, customer_code,
  count(*) FILTER (active BETWEEN '2023-05' AND '2024-04')::INT AS m12,
  count(*) FILTER (active BETWEEN '2023-11' AND '2024-04')::INT AS m6,
  CASE
    WHEN m6 < 4 THEN 'Irregular' WHEN m6 < 6 THEN 'Riesgo' WHEN m12 = 6 THEN 'Regular' WHEN m12 < 12 THEN 'Frecuente'
    ELSE 'Super'
  END AS regularity_class,
  CASE WHEN m6 < 4 THEN 'Irregular' ELSE 'Regular' END AS regularity
FROM months
GROUP BY company, customer_code
