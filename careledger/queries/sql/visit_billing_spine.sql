SELECT visit_id, visit_date, date_trunc('month', visit_date)::DATE AS visit_month, patient_id, age,
       CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band,
       gender, city, insurance_provider, chronic_flag, registration_date,
       department, visit_type, length_of_stay_hours, risk_score, risk_score = 'High' AS is_high_risk, doctor_id,
       bill_id, billing_date, date_trunc('month', billing_date)::DATE AS billing_month,
       billed_amount, approved_amount, claim_status, payment_days,
       claim_status = 'Paid' AS is_paid,
       claim_status = 'Pending' AS is_pending,
       claim_status = 'Rejected' AS is_rejected,
       if(is_paid, ifnull(approved_amount, 0), 0)::DECIMAL(12,2) AS collected_amount,
       if(is_paid OR is_rejected, billed_amount - ifnull(approved_amount, 0), 0)::DECIMAL(12,2) AS leakage_amount,
       if(is_pending, billed_amount, 0)::DECIMAL(12,2) AS pending_amount,
       date_diff('day', visit_date, billing_date)::INTEGER AS billing_lag_days
FROM visits JOIN patients USING (patient_id) JOIN billing USING (visit_id)
