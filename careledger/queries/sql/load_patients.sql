WITH checked AS (
    SELECT line_no, patient_id,
           CASE WHEN unparsable THEN 'type_coercion'
                WHEN patient_id IS NULL THEN 'id_missing'
                WHEN (age BETWEEN 0 AND 120) IS NOT TRUE THEN 'age_invalid'
                WHEN (gender IN ('M', 'F')) IS NOT TRUE THEN 'gender_invalid'
                WHEN city IS NULL OR insurance_provider IS NULL THEN 'city_or_provider_missing'
                WHEN (chronic_flag IN (0, 1)) IS NOT TRUE THEN 'chronic_flag_invalid'
                WHEN registration_date IS NULL THEN 'date_missing' END AS fault
    FROM _parsed_patients
), verdicts AS (
    SELECT line_no,
           ifnull(fault, if(line_no > min(line_no) OVER (PARTITION BY patient_id, fault), 'duplicate_id', NULL))
               AS reason
    FROM checked
)
SELECT verdicts.*, parsed.* EXCLUDE (line_no, unparsable)
FROM verdicts LEFT JOIN _parsed_patients AS parsed ON parsed.line_no = verdicts.line_no AND reason IS NULL
