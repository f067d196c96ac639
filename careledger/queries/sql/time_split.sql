SELECT split_name, target_name, class_name, count(*) AS split_rows,
       min(visit_date) AS first_date, max(visit_date) AS last_date,
       count(*) FILTER (class_name = if(model = 'A', risk_score, claim_status)) AS class_rows,
       round((100 * class_rows / split_rows)::DECIMAL(38,10), 2)::DOUBLE AS share_pct
FROM visit_billing_spine
JOIN (SELECT visit_id, unnest([split_name, 'all']) AS split_name FROM _splits) USING (visit_id)
CROSS JOIN _classes
GROUP BY split_name, target_name, class_name
