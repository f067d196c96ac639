SELECT model, model_version, predicted_class, count(*) AS predictions,
       count(*) / sum(count(*)) OVER served AS class_share,
       count(*) FILTER ((decision ->> 'action') = 'review') AS reviews,
       count(*) FILTER ((decision ->> 'action') = 'submit') AS submits,
       count(*) FILTER (json_array_length(defaults_applied) > 0) AS with_defaults,
       min(min(ts)) OVER served AS version_first_ts, max(max(ts)) OVER served AS version_last_ts,
       (version_last_ts AT TIME ZONE 'UTC') >= (version_first_ts AT TIME ZONE 'UTC') + INTERVAL 12 MONTH AS retrain_due
FROM prediction_log
GROUP BY model, model_version, predicted_class
WINDOW served AS (PARTITION BY model, model_version)
