SELECT city, count(*) AS visits, sum(billed_amount)::DECIMAL(22,2) AS total_billed,
       round((100 * sum(collected_amount) / nullif(total_billed, 0))::DECIMAL(38,10), 1)::DOUBLE
           AS realization_rate_pct,
       round(avg(100 * is_rejected::INT)::DECIMAL(38,10), 1)::DOUBLE AS rejection_rate_pct
FROM visit_billing_spine
GROUP BY city
