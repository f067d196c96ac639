-- Model inputs of valid requests (`id` is null) and of logged payloads.
WITH sources AS (
    SELECT request_id, model, map(list(field_name), list(text)) AS text, map(list(field_name), list(number)) AS number
    FROM _request_entries ANTI JOIN request_validation USING (request_id)
    GROUP BY request_id, model
    UNION ALL BY NAME
    SELECT * FROM _payload_fields
), basics AS (
    SELECT *,
           if(regexp_full_match(text['visit_date'], '\d{4}-\d\d-\d\d'), try_cast(text['visit_date'] AS DATE), NULL)
               AS day,
           if(model = 'B', number['billed_amount'], NULL) AS billed,
           if(model = 'B', number['length_of_stay_hours'], NULL) AS stay
    FROM sources
)
SELECT id, request_id, model,
       ifnull(array_to_string([name FOR name IN [
           'prior_visit_count', 'prior_high_risk_count', 'prior_rejection_count', 'days_since_last_visit',
           'prior_rejection_rate', 'doctor_load_30d', 'provider_prior_claim_count', 'provider_prior_rejection_rate'
       ] IF number[name] IS NULL], ','), '') AS defaults_applied,
       ifnull(number['prior_visit_count'], 0) AS prior_visit_count,
       ifnull(number['prior_high_risk_count'], 0) AS prior_high_risk_count,
       ifnull(number['prior_rejection_count'], 0) AS prior_rejection_count,
       number['days_since_last_visit'] AS days_since_last_visit,
       ifnull(number['prior_rejection_rate'],
              if(prior_visit_count > 0, prior_rejection_count / prior_visit_count, NULL)) AS prior_rejection_rate,
       number['age'] AS age, if(number['chronic_flag'] IN (0, 1), number['chronic_flag'], NULL) AS chronic_flag,
       ifnull(number['doctor_load_30d'], 0) AS doctor_load_30d,
       stay AS length_of_stay_hours, billed AS billed_amount,
       ln(1 + if(billed > -1, billed, NULL)) AS log_billed_amount,
       ifnull(number['provider_prior_claim_count'], 0) AS provider_prior_claim_count,
       number['provider_prior_rejection_rate'] AS provider_prior_rejection_rate,
       month(day)::DOUBLE AS month, (isodow(day) - 1)::DOUBLE AS day_of_week, week(day)::DOUBLE AS week_of_year,
       prior_visit_count = 0 AS is_first_visit, prior_visit_count > 0 AS has_prior_visit,
       text['department'] AS department, text['visit_type'] AS visit_type,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 50 THEN '50-64' WHEN age >= 35 THEN '35-49'
            WHEN age >= 18 THEN '18-34' WHEN age < 18 THEN '0-17' END AS age_band,
       text['gender'] AS gender, text['city'] AS city, abs(stay - 0.5) <= 5e-6 AS los_at_floor,
       if(model = 'B', text['risk_score'], NULL) AS risk_score,
       CASE WHEN billed >= 30000 THEN '30k+' WHEN billed >= 15000 THEN '15k-30k' WHEN billed >= 5000 THEN '5k-15k'
            WHEN billed < 5000 THEN '<5k' END AS billed_band,
       abs(billed - 500) <= 5e-3 AS billed_at_floor, text['insurance_provider'] AS insurance_provider,
       isodow(day) > 5 AS is_weekend
FROM basics
