SELECT * EXCLUDE (place), if(place <= 20, place, NULL)::INTEGER AS top_rank
FROM (
    SELECT doctor_id, count(*) AS visits, count(DISTINCT patient_id) AS unique_patients,
           count(DISTINCT department) AS departments_covered, count_if(is_high_risk)::BIGINT AS high_risk_visits,
           round(avg(length_of_stay_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours,
           sum(billed_amount)::DECIMAL(22,2) AS total_billed,
           round(avg(100 * is_rejected::INT)::DECIMAL(38,10), 1)::DOUBLE AS rejection_rate_pct,
           row_number() OVER (ORDER BY count(*) DESC, doctor_id) AS place
    FROM visit_billing_spine
    GROUP BY doctor_id
)
