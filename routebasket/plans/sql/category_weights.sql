SELECT * EXCLUDE (population) FROM weights_by_population WHERE population = 'batch'
