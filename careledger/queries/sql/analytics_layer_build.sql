WITH loaded AS (
    SELECT * FROM load_visits JOIN load_patients USING (patient_id) JOIN load_billing USING (visit_id)
), findings AS (
    SELECT count(*) AS n FROM load_patients ANTI JOIN load_visits USING (patient_id) WHERE reason IS NULL
    UNION ALL
    SELECT count(*) FROM load_visits ANTI JOIN load_billing USING (visit_id) WHERE reason IS NULL
    UNION ALL
    SELECT count(*) FILTER (visit_date < registration_date) + count(*) FILTER (length_of_stay_hours = 0.5)
    FROM load_visits JOIN load_patients USING (patient_id)
    UNION ALL
    SELECT count(*) FILTER (billing_date < visit_date) + count(*) FILTER (billed_amount = 500)
           + count(*) FILTER (approved_amount IS NULL)
           + count(*) FILTER (claim_status = 'Paid' AND approved_amount IS NULL)
           + count(*) FILTER (claim_status = 'Paid' AND payment_days IS NULL)
           + count(*) FILTER (claim_status = 'Rejected' AND approved_amount > 0)
           + count(approved_amount) FILTER (claim_status = 'Pending')
    FROM loaded
)
SELECT unnest(['department_scorecard', 'insurer_behavior', 'revenue_realization_monthly',
               'department_flow_monthly', 'doctor_workload']) AS view_name,
       unnest([count(DISTINCT department), count(DISTINCT insurance_provider),
               count(DISTINCT date_trunc('month', billing_date)),
               count(DISTINCT (date_trunc('month', visit_date), department)), count(DISTINCT doctor_id)]) AS row_count,
       count(*) AS record_total, ifnull(sum(billed_amount), 0)::DECIMAL(22,2) AS billed_total
FROM loaded
UNION ALL
SELECT 'rejection_analysis',
       count(DISTINCT department) + count(DISTINCT insurance_provider) + count(DISTINCT visit_type)
       + count(DISTINCT risk_score) + count(DISTINCT gender) + count(DISTINCT chronic_flag)
       + count(DISTINCT [age < 18, age < 35, age < 50, age < 65])
       + count(DISTINCT [billed_amount < 5000, billed_amount < 15000, billed_amount < 30000]),
       8 * count(*), NULL
FROM loaded
UNION ALL
SELECT 'data_quality_checks', 12, sum(n)::BIGINT, NULL FROM findings
