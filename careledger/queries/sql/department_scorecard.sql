-- Here and in the other files, the cast to a decimal removes floating-point noise before rounding half up.
SELECT *,
       (rank() OVER (ORDER BY high_risk_pct DESC))::INTEGER AS risk_rank,
       (rank() OVER (ORDER BY total_leakage DESC))::INTEGER AS leakage_rank
FROM (
    SELECT department, count(*) AS visits, count(DISTINCT patient_id) AS unique_patients,
           round(avg(stay)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours,
           round(median(stay)::DECIMAL(38,10), 2)::DOUBLE AS median_los_hours,
           round(avg(if(visit_type = 'ICU', stay, NULL))::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours_icu,
           count_if(is_high_risk)::BIGINT AS high_risk_visits,
           round(avg(100 * is_high_risk::INT)::DECIMAL(38,10), 1)::DOUBLE AS high_risk_pct,
           round(avg(100 * (visit_type = 'ER')::INT)::DECIMAL(38,10), 1)::DOUBLE AS er_pct,
           round(avg(100 * (visit_type = 'OPD')::INT)::DECIMAL(38,10), 1)::DOUBLE AS opd_pct,
           round(avg(100 * (visit_type = 'ICU')::INT)::DECIMAL(38,10), 1)::DOUBLE AS icu_pct,
           sum(billed_amount)::DECIMAL(22,2) AS total_billed,
           sum(collected_amount)::DECIMAL(22,2) AS total_collected,
           sum(leakage_amount)::DECIMAL(22,2) AS total_leakage,
           sum(pending_amount)::DECIMAL(22,2) AS total_pending,
           round((100 * total_collected / nullif(total_billed, 0))::DECIMAL(38,10), 1)::DOUBLE AS realization_rate_pct,
           round(avg(100 * is_rejected::INT)::DECIMAL(38,10), 1)::DOUBLE AS rejection_rate_pct,
           round(avg(if(is_paid, payment_days, NULL))::DECIMAL(38,10), 1)::DOUBLE AS avg_payment_days
    FROM (SELECT *, length_of_stay_hours::DOUBLE AS stay FROM visit_billing_spine)
    GROUP BY department
)
