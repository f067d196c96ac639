WITH served AS (
    SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, id) = 1
), final AS (
    SELECT request_id, override_class
    FROM prediction_override
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, id DESC) = 1
), judged AS (
    SELECT *, override_class <> predicted_class AS changed,
           if(changed, if(model = 'A', risk_score, claim_status), NULL) AS actual
    FROM served LEFT JOIN final USING (request_id) LEFT JOIN visit_billing_spine USING (visit_id)
)
SELECT model, model_version, count(*) AS requests, count(override_class) AS overridden,
       count(*) FILTER (changed) AS class_changed, count(actual) AS outcome_known,
       count(*) FILTER (actual = predicted_class) AS model_right,
       count(*) FILTER (actual = override_class) AS override_right
FROM judged
GROUP BY model, model_version
