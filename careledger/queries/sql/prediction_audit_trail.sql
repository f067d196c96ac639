SELECT log.id AS log_id, log.ts AS predicted_at, request_id, log.model, model_version, feature_spec_version,
       serving_version, endpoint, predicted_class, probabilities, decision, operating_threshold, client_host,
       manual.id AS override_id, manual.ts AS overridden_at, override_class, actor AS override_actor,
       reason AS override_reason, override_id IS NOT NULL AS was_overridden
FROM prediction_log AS log LEFT JOIN prediction_override AS manual USING (request_id)
