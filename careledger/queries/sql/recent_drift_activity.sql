WITH shown AS (
    SELECT id, run_ts, model, metric_kind, feature,
           round(try_cast(metric_value::VARCHAR AS DECIMAL(38,20)), 3)::DOUBLE AS metric_value,
           round(try_cast(reference_value::VARCHAR AS DECIMAL(38,20)), 3)::DOUBLE AS reference_value,
           band, alert, run_ts > max(run_ts) OVER () - INTERVAL 24 HOUR AS in_last_day
    FROM drift_history
)
SELECT 'alerts' AS list_name,
       (row_number() OVER (ORDER BY run_ts DESC, metric_value DESC NULLS FIRST, id DESC))::INTEGER AS list_rank, *
FROM shown WHERE alert QUALIFY list_rank <= 50
UNION ALL
SELECT 'latest', (row_number() OVER (ORDER BY run_ts DESC, id DESC))::INTEGER AS list_rank, *
FROM shown QUALIFY list_rank <= 20
