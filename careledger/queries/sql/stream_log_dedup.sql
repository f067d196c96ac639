SELECT request_id, id, ts, model, predicted_class, latency_ms, client_host, visit_id,
       count(*) OVER (PARTITION BY request_id) AS copies
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, id) = 1
