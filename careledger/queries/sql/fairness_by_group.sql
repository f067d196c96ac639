SELECT * EXCLUDE (period_name) FROM _group_rates WHERE period_name = 'all'
