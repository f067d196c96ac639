WITH new_patients AS (
    SELECT * EXCLUDE (line_no, reason) FROM load_patients WHERE reason IS NULL
    EXCEPT SELECT patient_id, age, gender, city, insurance_provider, chronic_flag, registration_date FROM patients
), new_visits AS (
    SELECT * EXCLUDE (line_no, reason) FROM load_visits WHERE reason IS NULL
    EXCEPT SELECT visit_id, patient_id, visit_date, department, visit_type, length_of_stay_hours, risk_score, doctor_id
    FROM visits
), new_claims AS (
    SELECT * EXCLUDE (line_no, reason) FROM load_billing WHERE reason IS NULL
    EXCEPT SELECT bill_id, visit_id, billed_amount, approved_amount, claim_status, payment_days, billing_date
    FROM billing
), merged_patients AS (
    SELECT *, 'unchanged' AS patient_change FROM patients ANTI JOIN new_patients USING (patient_id)
    UNION ALL BY NAME
    SELECT *, if(patient_id IN (SELECT patient_id FROM patients), 'updated', 'inserted') AS patient_change
    FROM new_patients
), merged_visits AS (
    SELECT *, 'unchanged' AS visit_change FROM visits ANTI JOIN new_visits USING (visit_id)
    UNION ALL BY NAME
    SELECT *, if(visit_id IN (SELECT visit_id FROM visits), 'updated', 'inserted') AS visit_change FROM new_visits
), merged_claims AS (
    SELECT *, 'unchanged' AS claim_change FROM billing ANTI JOIN new_claims USING (visit_id)
    UNION ALL BY NAME
    SELECT *, if(visit_id IN (SELECT visit_id FROM billing), 'updated', 'inserted') AS claim_change FROM new_claims
)
SELECT visit_id, patient_id, visit_date, length_of_stay_hours, insurance_provider, bill_id, claim_status,
       billed_amount, approved_amount, patient_change, visit_change, claim_change
FROM merged_visits LEFT JOIN merged_patients USING (patient_id) LEFT JOIN merged_claims USING (visit_id)
