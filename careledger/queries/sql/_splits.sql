SELECT visit_id,
       CASE WHEN visit_date < val_start THEN 'train'
            WHEN visit_date < val_start + INTERVAL 1 MONTH THEN 'val' ELSE 'test' END AS split_name
FROM (SELECT *, min(visit_date) OVER () + INTERVAL 9 MONTH AS val_start FROM visit_billing_spine)
