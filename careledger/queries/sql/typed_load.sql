SELECT 'patients' AS source_table, count(*) AS rows_read, count(patient_id) AS rows_loaded,
       count(reason) AS rows_rejected
FROM load_patients
UNION ALL
SELECT 'visits', count(*), count(visit_id), count(reason) FROM load_visits
UNION ALL
SELECT 'billing', count(*), count(bill_id), count(reason) FROM load_billing
