SELECT *,
       round((100 * collected_amount / nullif(billed_amount, 0))::DECIMAL(38,10), 1)::DOUBLE AS realization_rate_pct,
       round((100 * leakage_amount / nullif(billed_amount, 0))::DECIMAL(38,10), 1)::DOUBLE AS leakage_rate_pct
FROM (
    SELECT billing_month, count(*) AS claims, sum(COLUMNS('_amount$'))::DECIMAL(22,2)
    FROM (
        SELECT billing_month, billed_amount, ifnull(approved_amount, 0) AS approved_amount, collected_amount,
               pending_amount, if(is_rejected, billed_amount, 0) AS rejected_amount, leakage_amount
        FROM visit_billing_spine
    )
    GROUP BY billing_month
)
