SELECT visit_date, count(*) AS visits,
       count_if(visit_type = 'ER')::BIGINT AS er_visits,
       count_if(visit_type = 'OPD')::BIGINT AS opd_visits,
       count_if(visit_type = 'ICU')::BIGINT AS icu_visits,
       count_if(is_high_risk)::BIGINT AS high_risk_visits,
       count(DISTINCT patient_id) AS unique_patients,
       round(avg(length_of_stay_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours
FROM visit_billing_spine
GROUP BY ALL
