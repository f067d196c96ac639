SELECT *,
       (epoch_us(run_ts) - epoch_us(lag(run_ts) OVER (PARTITION BY model ORDER BY run_ts, run_id))) / 3.6e9
           AS hours_since_previous
FROM (
    SELECT model, run_id, max(run_ts) AS run_ts, max(window_n) AS window_n, count(*) AS metrics,
           count(*) FILTER (alert) AS alerts,
           count(*) FILTER (alert AND metric_kind = 'feature_psi') AS feature_alerts,
           count(*) FILTER (alert AND metric_kind = 'prediction_psi') AS prediction_alerts,
           count(*) FILTER (alert AND metric_kind = 'gate_fail_rate') AS gate_alerts,
           count(*) FILTER (alert AND metric_kind = 'perf_recall_costly') AS recall_alerts,
           CASE WHEN alerts > 0 THEN 'ALERT' WHEN bool_or(band = 'moderate') THEN 'WARN' ELSE 'OK' END AS run_status,
           max(window_n) < 200 AS low_volume
    FROM drift_history
    GROUP BY model, run_id
)
