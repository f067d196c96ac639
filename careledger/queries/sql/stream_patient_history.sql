SELECT patient_id, visit_date + 1 AS valid_from, lead(visit_date + 1) OVER so_far AS valid_until,
       (sum(count(*)) OVER so_far)::BIGINT AS prior_visit_count,
       (sum(count_if(is_high_risk)) OVER so_far)::BIGINT AS prior_high_risk_count,
       (sum(count_if(is_rejected)) OVER so_far)::BIGINT AS prior_rejection_count,
       prior_rejection_count / prior_visit_count AS prior_rejection_rate
FROM visit_billing_spine
GROUP BY patient_id, visit_date
WINDOW so_far AS (PARTITION BY patient_id ORDER BY visit_date)
