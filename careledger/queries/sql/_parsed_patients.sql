SELECT line_no, unparsable, cell['patient_id']::BIGINT AS patient_id, cell['age']::INTEGER AS age,
       cell['gender'] AS gender, cell['city'] AS city, cell['insurance_provider'] AS insurance_provider,
       cell['chronic_flag']::INTEGER AS chronic_flag, cell['registration_date']::DATE AS registration_date
FROM _parsed_lines
WHERE source_table = 'patients'
