SELECT *
FROM (SELECT *, ((FROM run_day) - last_visit)::INT AS elapsed_days FROM current_visit_plan)
WHERE list_contains(string_split(visit_days, ';'), isodow((FROM run_day) + 1)::VARCHAR)
  AND CASE cadence
    WHEN 'F1' THEN true WHEN 'F2' THEN elapsed_days > 13
    WHEN 'F3' THEN elapsed_days > 20 WHEN 'F4' THEN elapsed_days > 27
  END
