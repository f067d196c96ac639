SELECT *,
       (row_number() OVER (
           ORDER BY rejection_rate_pct DESC, avg_payment_days DESC NULLS FIRST, insurance_provider
       ))::INTEGER AS concern_rank
FROM (
    SELECT insurance_provider, count(*) AS claims,
           count_if(is_paid)::BIGINT AS paid_claims,
           count_if(is_pending)::BIGINT AS pending_claims,
           count_if(is_rejected)::BIGINT AS rejected_claims,
           round((100 * paid_claims / claims)::DECIMAL(38,10), 1)::DOUBLE AS paid_rate_pct,
           round((100 * pending_claims / claims)::DECIMAL(38,10), 1)::DOUBLE AS pending_rate_pct,
           round((100 * rejected_claims / claims)::DECIMAL(38,10), 1)::DOUBLE AS rejection_rate_pct,
           round(avg(if(is_pending, NULL, 100 * approved_ratio))::DECIMAL(38,10), 1)::DOUBLE AS avg_approved_ratio_pct,
           round(avg(days)::DECIMAL(38,10), 1)::DOUBLE AS avg_payment_days,
           round(quantile_cont(days, 0.9)::DECIMAL(38,8), 1)::DOUBLE AS p90_payment_days,
           sum(billed_amount)::DECIMAL(22,2) AS total_billed,
           sum(collected_amount)::DECIMAL(22,2) AS total_collected,
           sum(leakage_amount)::DECIMAL(22,2) AS total_leakage,
           round((100 * total_collected / nullif(total_billed, 0))::DECIMAL(38,10), 1)::DOUBLE AS realization_rate_pct
    FROM (SELECT *, if(is_paid, payment_days::DOUBLE, NULL) AS days FROM _banded_spine)
    GROUP BY insurance_provider
)
