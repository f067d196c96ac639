SELECT visit_id, patient_id, visit_date,
       count(*) OVER earlier AS prior_visit_count,
       count(*) FILTER (is_high_risk) OVER earlier AS prior_high_risk_count,
       count(*) FILTER (is_rejected) OVER earlier AS prior_rejection_count,
       prior_rejection_count / nullif(prior_visit_count, 0) AS prior_rejection_rate,
       (visit_date - max(visit_date) OVER earlier)::INTEGER AS days_since_last_visit,
       prior_visit_count = 0 AS is_first_visit,
       prior_visit_count > 0 AS has_prior_visit
FROM visit_billing_spine
WINDOW earlier AS (PARTITION BY patient_id ORDER BY visit_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
