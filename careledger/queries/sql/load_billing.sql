WITH checked AS (
    SELECT line_no, bill_id, visit_id,
           CASE WHEN unparsable THEN 'type_coercion'
                WHEN bill_id IS NULL THEN 'id_missing'
                WHEN (visit_id IN (SELECT visit_id FROM load_visits)) IS NOT TRUE THEN 'unknown_visit' END AS early,
           CASE WHEN (billed_amount >= 0) IS NOT TRUE THEN 'billed_invalid'
                WHEN approved_amount NOT BETWEEN 0 AND billed_amount THEN 'approved_invalid'
                WHEN (claim_status IN ('Paid', 'Pending', 'Rejected')) IS NOT TRUE THEN 'status_invalid'
                WHEN payment_days < 0 THEN 'payment_days_negative'
                WHEN billing_date IS NULL THEN 'date_missing' END AS late
    FROM _parsed_billing
), per_visit AS (
    SELECT *, min(line_no) FILTER (early IS NULL AND late IS NULL) OVER (PARTITION BY visit_id) AS first_good,
           coalesce(early, if(line_no > first_good, 'duplicate_visit', NULL), late) AS fault
    FROM checked
), verdicts AS (
    SELECT line_no,
           ifnull(fault, if(line_no > min(line_no) OVER (PARTITION BY bill_id, fault), 'duplicate_id', NULL))
               AS reason
    FROM per_visit
)
SELECT verdicts.*, parsed.* EXCLUDE (line_no, unparsable)
FROM verdicts LEFT JOIN _parsed_billing AS parsed ON parsed.line_no = verdicts.line_no AND reason IS NULL
