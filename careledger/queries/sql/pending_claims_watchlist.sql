SELECT (row_number() OVER (ORDER BY billed_amount DESC, visit_id))::INTEGER AS watch_rank,
       visit_id, department, insurance_provider, billed_amount, billing_date
FROM visit_billing_spine
WHERE is_pending AND billed_amount >= 30000
QUALIFY watch_rank <= 25
