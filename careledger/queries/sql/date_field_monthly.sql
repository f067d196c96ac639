WITH dates AS (
    SELECT kind, date_trunc('month', day)::DATE AS month_start
    FROM visit_billing_spine UNPIVOT (day FOR kind IN (visit_date, billing_date, registration_date))
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dates
)
SELECT month_start,
       count(*) FILTER (kind = 'visit_date') AS by_visit_date,
       count(*) FILTER (kind = 'billing_date') AS by_billing_date,
       count(*) FILTER (kind = 'registration_date') AS by_registration_date
FROM calendar LEFT JOIN dates USING (month_start)
GROUP BY month_start
