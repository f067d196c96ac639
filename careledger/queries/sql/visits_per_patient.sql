SELECT visit_count, count(*) AS patients
FROM (SELECT count(*) AS visit_count FROM visit_billing_spine GROUP BY patient_id)
GROUP BY ALL
