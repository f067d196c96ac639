WITH latest_answers AS (
    SELECT * FROM prediction_log SEMI JOIN stream_log_dedup USING (id)
    WHERE model = 'B'
    QUALIFY visit_id IS NULL OR row_number() OVER (PARTITION BY visit_id ORDER BY ts DESC, id DESC) = 1
), latest_overrides AS (
    SELECT request_id, override_class FROM prediction_override
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, id DESC) = 1
)
SELECT a.request_id, row_number() OVER (ORDER BY score DESC, a.ts, id) AS queue_rank, visit_id, a.ts AS scored_at,
       model_version, score AS p_rejected, number['billed_amount'] AS billed_amount,
       text['department'] AS department, text['insurance_provider'] AS insurance_provider, override_class
FROM latest_answers AS a
LEFT JOIN latest_overrides USING (request_id)
LEFT JOIN billing USING (visit_id)
JOIN _logged_scores USING (id)
LEFT JOIN _payload_fields USING (id)
WHERE is_costly AND (decision ->> 'action') = 'review' AND ifnull(claim_status, '') NOT IN ('Paid', 'Rejected')
