WITH checked AS (
    SELECT line_no, visit_id,
           CASE WHEN unparsable THEN 'type_coercion'
                WHEN visit_id IS NULL THEN 'id_missing'
                WHEN (patient_id IN (SELECT patient_id FROM load_patients)) IS NOT TRUE THEN 'unknown_patient'
                WHEN visit_date IS NULL THEN 'date_missing'
                WHEN department IS NULL THEN 'department_missing'
                WHEN (visit_type IN ('ER', 'OPD', 'ICU')) IS NOT TRUE THEN 'visit_type_invalid'
                WHEN (length_of_stay_hours >= 0) IS NOT TRUE THEN 'stay_invalid'
                WHEN (risk_score IN ('Low', 'Medium', 'High')) IS NOT TRUE THEN 'risk_score_invalid'
                WHEN doctor_id IS NULL THEN 'doctor_missing' END AS fault
    FROM _parsed_visits
), verdicts AS (
    SELECT line_no,
           ifnull(fault, if(line_no > min(line_no) OVER (PARTITION BY visit_id, fault), 'duplicate_id', NULL))
               AS reason
    FROM checked
)
SELECT verdicts.*, parsed.* EXCLUDE (line_no, unparsable)
FROM verdicts LEFT JOIN _parsed_visits AS parsed ON parsed.line_no = verdicts.line_no AND reason IS NULL
