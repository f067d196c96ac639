SELECT * EXCLUDE (id) FROM _assembled_inputs WHERE id IS NULL
