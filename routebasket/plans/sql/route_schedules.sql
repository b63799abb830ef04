SELECT route, count(*) AS customers, count(*) - count(visit_days) AS unscheduled,
  list_sort(list_distinct(list(visit_days))) AS schedules
FROM current_visit_plan
GROUP BY route
