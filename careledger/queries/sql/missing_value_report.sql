SELECT column_name, n_missing, pct_missing FROM column_profile WHERE n_missing > 0 AND column_name <> 'approved_ratio'
