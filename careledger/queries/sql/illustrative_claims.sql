SELECT CASE WHEN rejected AND p_costly >= 0.20::DOUBLE THEN 'caught_rejection'
            WHEN actual_class = 'Paid' AND p_costly >= 0.20::DOUBLE THEN 'false_alarm'
            WHEN actual_class = 'Paid' AND p_costly < 0.06::DOUBLE THEN 'clear_paid' END AS case_name,
       id, visit_id, actual_class, p_costly, billed_amount
FROM _claim_outcomes
WHERE split_name = 'test' AND case_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_name ORDER BY if(case_name = 'clear_paid', p_costly, -p_costly), id) = 1
