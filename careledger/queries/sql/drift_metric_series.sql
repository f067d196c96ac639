SELECT id, series_name, model, run_ts, metric_kind,
       nullif(if(metric_kind = 'perf_recall_costly' AND series_name = 'baseline', reference_value, metric_value),
              'NaN'::DOUBLE) AS point_value
FROM drift_history, unnest(
    CASE WHEN metric_kind = 'feature_psi' AND metric_value >= 0.05::DOUBLE AND NOT isnan(metric_value)
             THEN [ifnull(feature, 'unknown')]
         WHEN metric_kind = 'prediction_psi' THEN ['prediction_psi']
         WHEN metric_kind = 'perf_recall_costly' AND model = 'B' THEN ['recall', 'baseline'] END
) AS series(series_name)
