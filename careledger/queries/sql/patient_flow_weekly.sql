SELECT date_trunc('week', visit_date)::DATE AS week_start,
       sum(daily.visits)::BIGINT AS visits,
       sum(high_risk_visits)::BIGINT AS high_risk_visits,
       round(avg(avg_los_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours,
       (rank() OVER (ORDER BY sum(daily.visits) DESC))::INTEGER AS busy_rank
FROM patient_flow_daily AS daily
GROUP BY week_start
