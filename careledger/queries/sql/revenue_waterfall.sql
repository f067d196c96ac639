WITH claims AS (
    SELECT 'recorded' AS basis, ifnull(approved_amount, 0) AS granted, * FROM visit_billing_spine
    UNION ALL
    SELECT 'imputed', ifnull(approved_amount, if(is_paid, billed_amount, 0)), * FROM visit_billing_spine
), sums AS (
    SELECT basis,
           ifnull(sum(billed_amount), 0) AS total,
           total AS billed,
           ifnull(sum(granted) FILTER (is_paid), 0) AS collected,
           ifnull(sum(billed_amount) FILTER (is_pending), 0) AS pending,
           ifnull(sum(billed_amount - granted) FILTER (is_paid OR is_rejected), 0) AS leakage
    FROM (VALUES ('recorded'), ('imputed')) AS bases(basis) LEFT JOIN claims USING (basis)
    GROUP BY basis
)
SELECT basis, component, amount::DECIMAL(22,2) AS amount,
       round((100 * amount / nullif(total, 0))::DECIMAL(38,10), 2)::DOUBLE AS pct_of_billed
FROM sums UNPIVOT (amount FOR component IN (billed, collected, pending, leakage))
