WITH readings(model, metric_kind, feature, metric_value, reference_value, band, alert) AS (
    SELECT model, 'feature_psi', feature, psi, 0::DOUBLE, band, (psi > 0.25) IS TRUE FROM feature_drift_psi
    UNION ALL
    SELECT model, 'feature_ks', feature, ks_stat, 0, band, false FROM feature_drift_ks WHERE ks_stat IS NOT NULL
    UNION ALL
    SELECT model, 'prediction_psi', NULL, max(mix_psi) AS psi, 0,
           CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'moderate' ELSE 'significant' END, psi > 0.20
    FROM prediction_mix_drift GROUP BY model
    UNION ALL
    SELECT model, 'class_share', class_name, current_share, reference_share, 'info', false FROM prediction_mix_drift
    UNION ALL
    SELECT DISTINCT model, 'gate_fail_rate', NULL, fail_rate, 0, if(passed, 'ok', 'alert'), NOT passed
    FROM validation_gate
    UNION ALL
    SELECT model, 'perf_recall_costly', 'Rejected', recall_rate, 0.62, if(recall_breach, 'alert', 'ok'), recall_breach
    FROM performance_drift WHERE model = 'B'
    UNION ALL
    SELECT model, 'perf_net_recovered', NULL, net_per_month, 250000, 'info', false
    FROM performance_drift WHERE model = 'B'
)
SELECT *,
       CASE WHEN bool_or(alert) OVER run THEN 'ALERT' WHEN bool_or(band = 'moderate') OVER run THEN 'WARN'
            ELSE 'OK' END AS run_status
FROM readings JOIN (SELECT model, count(*) AS window_n FROM _last_week GROUP BY model) USING (model)
WINDOW run AS (PARTITION BY model)
