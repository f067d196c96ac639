WITH findings AS (
    SELECT model, metric_kind AS trigger_name FROM sustained_drift_triggers WHERE is_open
    UNION ALL
    SELECT model, 'new_category'
    FROM _payload_fields SEMI JOIN _last_week USING (id) CROSS JOIN _known
    WHERE text['department'] NOT IN known['department'] OR text['city'] NOT IN known['city']
          OR text['insurance_provider'] NOT IN known['insurance_provider']
    UNION ALL
    SELECT model, 'model_age' FROM model_version_usage GROUP BY model
    HAVING first(retrain_due ORDER BY version_last_ts DESC, version_first_ts DESC)
    UNION ALL
    SELECT 'B', unnest([if(arg_max(recall_trigger, as_of_date), 'recall', NULL),
                        if(arg_max(calibration_trigger, as_of_date), 'calibration', NULL)])
    FROM trailing_quarter_performance
), triggers AS (
    SELECT model, unnest(['feature_psi', 'prediction_psi', 'gate_fail_rate', 'new_category', 'model_age']
                         || if(model = 'B', ['recall', 'calibration'], [])) AS trigger_name
    FROM (VALUES ('A'), ('B')) AS models(model)
)
SELECT model, trigger_name, count(found.model) AS findings, count(found.model) > 0 AS is_firing
FROM triggers LEFT JOIN findings AS found USING (model, trigger_name)
GROUP BY model, trigger_name
