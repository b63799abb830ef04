-- Within one week, a customer who is not weekly can be visited only on the first day that qualifies.
WITH days AS (
  SELECT *,
    list_contains(string_split(visit_days, ';'), isodow(visit_date)::VARCHAR) AS is_scheduled,
    is_scheduled
      AND visit_date - 1 - last_visit > CASE cadence WHEN 'F2' THEN 13 WHEN 'F3' THEN 20 WHEN 'F4' THEN 27 END
      AS qualifies
  FROM (SELECT *, DATE '2024-05-17' + unnest([0, 1, 2, 3, 4, 5, 6]) AS visit_date FROM current_visit_plan)
)
SELECT route, visit_date,
  count(*) FILTER (is_scheduled) AS scheduled,
  count(*) FILTER (is_scheduled AND (cadence = 'F1' OR visit_date = first_day)) AS visited
FROM (SELECT *, min(visit_date) FILTER (qualifies) OVER (PARTITION BY customer_id) AS first_day FROM days)
GROUP BY ALL
