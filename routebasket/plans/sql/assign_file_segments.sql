WITH labelled AS (
  SELECT 'MX|0030|' || customer_code AS customer_id, sale_date, net_amount <= 0 AS demoted,
    coalesce(
      (SELECT min(segment) FROM customer_segments s WHERE s.customer_id = 'MX|0030|' || customer_code), 'OPTIMIZAR'
    ) AS segment
  FROM company_lines
)
SELECT customer_id, segment, count(*) FILTER (demoted) AS demoted_lines,
  first(label ORDER BY sale_date, label) AS demoted_segment
FROM (SELECT *, CASE WHEN demoted THEN 'OPTIMIZAR' ELSE segment END AS label FROM labelled)
GROUP BY ALL
