WITH judged AS (
    SELECT source_table, column_name, parsed, try_cast(parsed AS DECIMAL(38,2)) AS number,
           CASE column_name
               WHEN 'age' THEN number NOT BETWEEN 0 AND 120
               WHEN 'gender' THEN parsed NOT IN ('M', 'F')
               WHEN 'chronic_flag' THEN number NOT IN (0, 1)
               WHEN 'visit_type' THEN parsed NOT IN ('ER', 'OPD', 'ICU')
               WHEN 'risk_score' THEN parsed NOT IN ('Low', 'Medium', 'High')
               WHEN 'claim_status' THEN parsed NOT IN ('Paid', 'Pending', 'Rejected')
               WHEN 'approved_amount' THEN number < 0 OR number > claim.billed_amount
               ELSE number < 0 END AS out_of_domain,
           if(source_table = 'visits', number IN (SELECT patient_id FROM _parsed_patients),
              number IN (SELECT visit_id FROM _parsed_visits)) AS has_parent
    FROM _cells LEFT JOIN _parsed_billing AS claim USING (line_no)
), counted AS (
    SELECT source_table, column_name, source_table || '.' || column_name AS path, count(*) AS rows_checked,
           if(column_name IN ('approved_amount', 'payment_days'), NULL, count(*) - count(parsed)) AS not_null,
           if(path IN ('patients.patient_id', 'visits.visit_id', 'billing.bill_id', 'billing.visit_id'),
              count(parsed) - count(DISTINCT parsed), NULL) AS "unique",
           if(path IN ('visits.patient_id', 'billing.visit_id'), count(parsed) FILTER (has_parent IS NOT TRUE), NULL)
               AS foreign_key,
           if(regexp_matches(column_name, '(_id|_date|city|provider|department)$'), NULL,
              count(*) FILTER (out_of_domain)) AS "check"
    FROM judged
    GROUP BY source_table, column_name
)
SELECT source_table, column_name, constraint_kind, violations, rows_checked
FROM counted UNPIVOT (violations FOR constraint_kind IN (not_null, "unique", foreign_key, "check"))
