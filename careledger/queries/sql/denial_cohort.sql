SELECT *,
       round((100 * rejected / claims)::DECIMAL(38,10), 2)::DOUBLE AS rejection_rate_pct,
       round((100 * pending / claims)::DECIMAL(38,10), 2)::DOUBLE AS pending_rate_pct,
       round((100 * paid / claims)::DECIMAL(38,10), 2)::DOUBLE AS paid_rate_pct,
       round((100 * denied_billed / nullif(sum(denied_billed) OVER (), 0))::DECIMAL(38,10), 2)::DOUBLE
           AS denied_share_pct
FROM (
    SELECT billed_band, list_position(['<5k', '5k-15k', '15k-30k', '30k+'], billed_band) AS band_order,
           count(*) AS claims, count_if(is_rejected)::BIGINT AS rejected, count_if(is_pending)::BIGINT AS pending,
           count_if(is_paid)::BIGINT AS paid, sum(billed_amount)::DECIMAL(22,2) AS total_billed,
           sum(if(is_rejected, billed_amount, 0))::DECIMAL(22,2) AS denied_billed
    FROM _banded_spine
    GROUP BY ALL
)
