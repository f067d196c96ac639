SELECT * REPLACE (nullif(metric_value, 'NaN'::DOUBLE) AS metric_value)
FROM drift_history
QUALIFY row_number() OVER (PARTITION BY model, metric_kind ORDER BY run_ts DESC, id DESC) = 1
