SELECT visit_month, count(*) AS visits, count_if(is_high_risk)::BIGINT AS high_risk_visits,
       count(DISTINCT patient_id) AS unique_patients,
       round(avg(100 * is_high_risk::INT)::DECIMAL(38,10), 2)::DOUBLE AS high_risk_pct,
       round(avg(length_of_stay_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours,
       visit_month >= (SELECT min(visit_date) FROM visit_billing_spine)
           AND last_day(visit_month) <= (SELECT max(visit_date) FROM visit_billing_spine) AS is_full_month
FROM visit_billing_spine
GROUP BY visit_month
