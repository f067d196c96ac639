SELECT id, ts, model, visit_id, visit_date, split_name, if(model = 'A', risk_score, claim_status) AS actual_class,
       predicted_class, score AS p_costly, gender, age_band, city, insurance_provider, billed_amount, leakage_amount
FROM prediction_log
JOIN visit_billing_spine USING (visit_id) JOIN _splits USING (visit_id) JOIN _logged_scores USING (id)
WHERE is_costly
