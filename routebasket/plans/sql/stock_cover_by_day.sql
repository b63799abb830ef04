SELECT * EXCLUDE (population, basis) FROM stock_cover_by_population WHERE population = 'batch' AND basis = 'day'
