SELECT *,
       ['<5k', '5k-15k', '15k-30k', '30k+'][
           1 + (billed_amount >= 5000)::INT + (billed_amount >= 15000)::INT + (billed_amount >= 30000)::INT
       ] AS billed_band,
       approved_amount::DOUBLE / nullif(billed_amount, 0)::DOUBLE AS approved_ratio
FROM visit_billing_spine
