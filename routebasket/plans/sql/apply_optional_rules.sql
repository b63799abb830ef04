SELECT * EXCLUDE (rule_set) FROM picks_by_variant WHERE rule_set = 'optional'
