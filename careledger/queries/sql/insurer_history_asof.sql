SELECT visit_id, insurance_provider, visit_date,
       count(*) OVER earlier AS provider_prior_claim_count,
       count(*) FILTER (is_rejected) OVER earlier / nullif(provider_prior_claim_count, 0)
           AS provider_prior_rejection_rate
FROM visit_billing_spine
WINDOW earlier AS (PARTITION BY insurance_provider ORDER BY visit_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
