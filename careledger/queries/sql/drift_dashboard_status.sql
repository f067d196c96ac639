WITH totals AS (
    SELECT model, latest_run_id, max(run_ts) AS latest_run_ts,
           count(*) FILTER (alert AND run_id = latest_run_id) AS latest_alerts,
           count(*) AS total_rows, count(*) FILTER (alert) AS total_alerts, count(DISTINCT run_id) AS total_runs
    FROM (
        SELECT *, first(run_id) OVER (PARTITION BY model ORDER BY run_ts DESC, id DESC) AS latest_run_id
        FROM drift_history
    )
    GROUP BY model, latest_run_id
), latest AS (
    SELECT model, max(metric_value) FILTER (metric_kind = 'gate_fail_rate') AS gate_fail_rate,
           max(metric_value) FILTER (metric_kind = 'perf_recall_costly') AS recall_rate
    FROM _latest_readings
    GROUP BY model
), rules AS (
    SELECT model, first(rule ORDER BY n DESC, rule) AS top_gate_rule
    FROM (
        SELECT model, entry.value ->> 'rule' AS rule, try_cast(entry.value ->> 'n_offending' AS DOUBLE) AS n
        FROM _latest_readings, json_each(try_cast(detail AS JSON), '$.by_rule') AS entry
        WHERE metric_kind = 'gate_fail_rate'
    )
    WHERE n > 0
    GROUP BY model
)
SELECT model, latest_run_id, latest_run_ts, latest_alerts, latest_alerts > 0 AS is_alerting, gate_fail_rate,
       recall_rate, top_gate_rule, total_rows, total_alerts, total_runs
FROM totals JOIN latest USING (model) LEFT JOIN rules USING (model)
