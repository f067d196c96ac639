SELECT model, run_id, run_ts, entry.value ->> 'rule' AS rule_name, entry.value ->> 'severity' AS severity,
       try_cast(entry.value ->> 'n_offending' AS BIGINT) AS n_offending
FROM _latest_readings, json_each(try_cast(detail AS JSON), '$.by_rule') AS entry
WHERE metric_kind = 'gate_fail_rate'
