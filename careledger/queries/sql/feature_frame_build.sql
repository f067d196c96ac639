SELECT visit_id, patient_id, visit_date,
       risk_score AS target_risk_score, claim_status AS target_claim_status,
       is_high_risk AS target_is_high_risk, is_rejected AS target_is_rejected,
       prior_visit_count, prior_high_risk_count, prior_rejection_count, is_first_visit, days_since_last_visit,
       has_prior_visit, prior_rejection_rate,
       department, visit_type, age, age_band, gender, city, chronic_flag, doctor_id, doctor_load_30d,
       length_of_stay_hours, length_of_stay_hours = 0.5 AS los_at_floor, risk_score,
       billed_amount, ln(1 + billed_amount::DOUBLE) AS log_billed_amount, billed_band,
       billed_amount = 500 AS billed_at_floor,
       insurance_provider, provider_prior_claim_count, provider_prior_rejection_rate,
       strftime(visit_date, '%Y-%m') AS visit_month, month(visit_date)::INTEGER AS month,
       (isodow(visit_date) - 1)::INTEGER AS day_of_week, dayname(visit_date) AS day_name,
       isodow(visit_date) > 5 AS is_weekend, week(visit_date)::INTEGER AS week_of_year,
       quarter(visit_date)::INTEGER AS quarter, dayofyear(visit_date)::INTEGER AS day_of_year
FROM _banded_spine
NATURAL JOIN patient_history_asof NATURAL JOIN doctor_load_asof NATURAL JOIN insurer_history_asof
