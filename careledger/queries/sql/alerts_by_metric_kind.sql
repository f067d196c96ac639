SELECT model, metric_kind, count(*) AS readings, count(*) FILTER (alert) AS alerts,
       count(DISTINCT run_id) FILTER (alert) AS alerting_runs,
       count(*) FILTER (alert AND run_ts > (SELECT max(run_ts) - INTERVAL 24 HOUR FROM drift_history))
           AS alerts_last_day,
       max(run_ts) FILTER (alert) AS last_alert_ts
FROM drift_history
GROUP BY model, metric_kind
