SELECT visit_id, doctor_id, visit_date,
       count(*) OVER (PARTITION BY doctor_id ORDER BY visit_date RANGE INTERVAL 30 DAY PRECEDING EXCLUDE GROUP)
           AS doctor_load_30d
FROM visit_billing_spine
