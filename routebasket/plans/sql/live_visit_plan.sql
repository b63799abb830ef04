SELECT * FROM current_visit_plan
