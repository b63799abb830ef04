SELECT * EXCLUDE (rule_set, segment, category, category_rank) FROM orders_by_variant WHERE rule_set = 'current'
