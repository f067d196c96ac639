WITH readings AS (
    SELECT *,
           metric_value > CASE metric_kind WHEN 'feature_psi' THEN 0.25 WHEN 'prediction_psi' THEN 0.20
                                           WHEN 'gate_fail_rate' THEN 0.01 END::DOUBLE AS breaches,
           row_number() OVER series AS position, lead(id) OVER series IS NULL AS is_last
    FROM drift_history
    WHERE NOT isnan(metric_value)
    WINDOW series AS (PARTITION BY model, metric_kind, feature ORDER BY run_ts, id)
), spells AS (
    SELECT *, position - row_number() OVER (PARTITION BY model, metric_kind, feature ORDER BY position) AS spell
    FROM readings
    WHERE breaches
), timed AS (
    SELECT *,
           CASE metric_kind WHEN 'feature_psi' THEN row_number() OVER so_far >= 2
                WHEN 'prediction_psi' THEN run_ts >= min(run_ts) OVER so_far + INTERVAL 168 HOUR
                ELSE run_ts > min(run_ts) OVER so_far + INTERVAL 24 HOUR END AS triggers
    FROM spells
    WINDOW so_far AS (PARTITION BY model, metric_kind, feature, spell ORDER BY position)
)
SELECT arg_min(id, position) AS first_id, model, metric_kind, feature, min(run_ts) AS first_run_ts,
       max(run_ts) AS last_run_ts, min(run_ts) FILTER (triggers) AS triggered_at, count(*) AS runs,
       max(metric_value) AS peak_value, bool_or(is_last) AS is_open
FROM timed
GROUP BY model, metric_kind, feature, spell
HAVING bool_or(triggers)
