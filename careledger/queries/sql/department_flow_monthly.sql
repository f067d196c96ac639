SELECT visit_month, department, count(*) AS visits, count(DISTINCT patient_id) AS unique_patients,
       count_if(is_high_risk)::BIGINT AS high_risk_visits,
       round(avg(length_of_stay_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours,
       sum(billed_amount)::DECIMAL(22,2) AS total_billed,
       sum(collected_amount)::DECIMAL(22,2) AS total_collected
FROM visit_billing_spine
GROUP BY ALL
