SELECT line_no, unparsable, cell['bill_id']::BIGINT AS bill_id, cell['visit_id']::BIGINT AS visit_id,
       cell['billed_amount']::DECIMAL(12,2) AS billed_amount,
       cell['approved_amount']::DECIMAL(12,2) AS approved_amount, cell['claim_status'] AS claim_status,
       cell['payment_days']::DECIMAL(6,2) AS payment_days, cell['billing_date']::DATE AS billing_date
FROM _parsed_lines
WHERE source_table = 'billing'
