WITH linked AS (
    SELECT * FROM visits LEFT JOIN patients USING (patient_id) LEFT JOIN billing USING (visit_id)
), checks(check_name, severity, records_flagged, records_total) AS (
    SELECT 'visits_without_billing', 'ERROR', count(*) - count(bill_id), count(*) FROM linked
    UNION ALL SELECT 'paid_missing_approved_amount', 'ERROR', count(*) - count(approved_amount), count(*)
    FROM billing WHERE claim_status = 'Paid'
    UNION ALL SELECT 'rejected_with_positive_approved', 'ERROR', count(*) FILTER (approved_amount > 0), count(*)
    FROM billing WHERE claim_status = 'Rejected'
    UNION ALL SELECT 'approved_exceeds_billed', 'ERROR', count(*) FILTER (approved_amount > billed_amount), count(*)
    FROM billing
    UNION ALL SELECT 'visit_before_registration', 'WARN', count(*) FILTER (visit_date < registration_date), count(*)
    FROM linked
    UNION ALL SELECT 'billing_before_visit', 'WARN', count(*) FILTER (billing_date < visit_date), count(*)
    FROM billing LEFT JOIN visits USING (visit_id)
    UNION ALL SELECT 'paid_missing_payment_days', 'WARN', count(*) - count(payment_days), count(*)
    FROM billing WHERE claim_status = 'Paid'
    UNION ALL SELECT 'los_at_floor_0_5h', 'WARN', count(*) FILTER (length_of_stay_hours = 0.5), count(*) FROM visits
    UNION ALL SELECT 'billed_at_floor_500', 'WARN', count(*) FILTER (billed_amount = 500), count(*) FROM billing
    UNION ALL SELECT 'patients_without_visits', 'INFO',
                     count(*) FILTER (patient_id NOT IN (SELECT patient_id FROM visits)), count(*)
    FROM patients
    UNION ALL SELECT 'pending_with_approved_amount', 'INFO', count(approved_amount), count(*)
    FROM billing WHERE claim_status = 'Pending'
    UNION ALL SELECT 'approved_amount_missing_any', 'INFO', count(*) - count(approved_amount), count(*) FROM billing
)
SELECT *, round((100 * records_flagged / nullif(records_total, 0))::DECIMAL(38,10), 2)::DOUBLE AS pct_flagged
FROM checks
