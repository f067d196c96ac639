SELECT chronic_flag, count(*) AS visits, count(DISTINCT patient_id) AS patients,
       round((visits / patients)::DECIMAL(38,10), 2)::DOUBLE AS visits_per_patient,
       round(avg(100 * is_high_risk::INT)::DECIMAL(38,10), 1)::DOUBLE AS high_risk_pct,
       round(avg(length_of_stay_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours
FROM visit_billing_spine
GROUP BY chronic_flag
