-- The quality rules on the rows of five datasets. A column that a dataset lacks is null.
WITH datasets AS (
    SELECT 'spine' AS dataset, * FROM visit_billing_spine
    UNION ALL BY NAME SELECT 'raw_patients' AS dataset, * FROM _parsed_patients
    UNION ALL BY NAME SELECT 'raw_visits' AS dataset, * FROM _parsed_visits
    UNION ALL BY NAME SELECT 'raw_billing' AS dataset, * FROM _parsed_billing
    UNION ALL BY NAME
    SELECT 'linked' AS dataset, v.line_no AS visit_line, p.line_no AS patient_line, b.line_no AS bill_line,
           * EXCLUDE (line_no, unparsable)
    FROM _parsed_visits AS v JOIN _parsed_patients AS p USING (patient_id) JOIN _parsed_billing AS b USING (visit_id)
)
SELECT dataset, visit_line, patient_line, bill_line, visit_id,
       (gender IN known['gender']) IS NOT TRUE AS flag_gender_enum,
       (visit_type IN known['visit_type']) IS NOT TRUE AS flag_visit_type_enum,
       (risk_score IN known['risk_score']) IS NOT TRUE AS flag_risk_score_enum,
       (claim_status IN known['claim_status']) IS NOT TRUE AS flag_claim_status_enum,
       (department IN known['department']) IS NOT TRUE AS flag_department_enum,
       (city IN known['city']) IS NOT TRUE AS flag_city_enum,
       (insurance_provider IN known['insurance_provider']) IS NOT TRUE AS flag_provider_enum,
       (age BETWEEN 0 AND 120) IS NOT TRUE AS flag_age_range,
       (length_of_stay_hours < 0) IS TRUE AS flag_los_negative,
       (billed_amount < 0) IS TRUE AS flag_billed_negative,
       (payment_days < 0) IS TRUE AS flag_payment_days_negative,
       (approved_amount > billed_amount) IS TRUE AS flag_approved_exceeds_billed,
       (approved_amount < 0) IS TRUE AS flag_approved_negative,
       (length_of_stay_hours = 0.5) IS TRUE AS flag_los_at_floor,
       (billed_amount = 500) IS TRUE AS flag_billed_at_floor,
       (claim_status = 'Paid' AND approved_amount IS NULL) IS TRUE AS flag_paid_missing_approved,
       (claim_status = 'Paid' AND payment_days IS NULL) IS TRUE AS flag_paid_missing_payment_days,
       (claim_status = 'Rejected' AND approved_amount > 0) IS TRUE AS flag_rejected_with_approved,
       (claim_status = 'Pending' AND approved_amount IS NOT NULL) IS TRUE AS flag_pending_with_approved,
       (claim_status = 'Rejected' AND payment_days IS NOT NULL) IS TRUE AS flag_rejected_with_payment_days,
       (billing_date < visit_date) IS TRUE AS flag_billing_before_visit,
       (visit_date < registration_date) IS TRUE AS flag_visit_before_registration
FROM datasets CROSS JOIN _known
