SELECT (isodow(visit_date) - 1)::INTEGER AS day_of_week, strftime(visit_date, '%a') AS day_name, count(*) AS visits,
       round(avg(100 * is_high_risk::INT)::DECIMAL(38,10), 2)::DOUBLE AS high_risk_pct,
       round(avg(length_of_stay_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours
FROM visit_billing_spine
GROUP BY ALL
