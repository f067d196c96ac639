WITH measured AS (
    SELECT *, quantile_cont(x, 0.01) OVER (PARTITION BY field_name) AS p01
    FROM (SELECT COLUMNS(['length_of_stay_hours', 'billed_amount'])::DOUBLE FROM visit_billing_spine)
    UNPIVOT (x FOR field_name IN (COLUMNS(*)))
)
SELECT field_name, floor_value, count(*) FILTER (x = floor_value) AS n_at_floor,
       round(avg(100 * (x = floor_value)::INT)::DECIMAL(38,10), 3)::DOUBLE AS pct_at_floor,
       min(x) FILTER (x > floor_value) AS next_value,
       round(avg(100 * (x <= p01 + 1e-9)::INT)::DECIMAL(38,10), 2)::DOUBLE AS pct_up_to_p01,
       median(x) AS median_value
FROM (VALUES ('length_of_stay_hours', 0.5::DOUBLE), ('billed_amount', 500)) AS floors(field_name, floor_value)
LEFT JOIN measured USING (field_name)
GROUP BY field_name, floor_value
