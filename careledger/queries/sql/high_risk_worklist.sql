SELECT visit_id, visit_date, department, visit_type, length_of_stay_hours, patient_id, age, age_band, gender, city,
       insurance_provider, chronic_flag, billed_amount, approved_amount, claim_status, payment_days
FROM visit_billing_spine
WHERE risk_score = 'High'
