SELECT line_no, unparsable, cell['visit_id']::BIGINT AS visit_id, cell['patient_id']::BIGINT AS patient_id,
       cell['visit_date']::DATE AS visit_date, cell['department'] AS department, cell['visit_type'] AS visit_type,
       cell['length_of_stay_hours']::DECIMAL(6,2) AS length_of_stay_hours, cell['risk_score'] AS risk_score,
       cell['doctor_id']::BIGINT AS doctor_id
FROM _parsed_lines
WHERE source_table = 'visits'
