SELECT * EXCLUDE (population) FROM trend_by_population WHERE population = 'batch'
