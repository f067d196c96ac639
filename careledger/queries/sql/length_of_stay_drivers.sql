SELECT *,
       round((avg_los_hours - (SELECT avg(length_of_stay_hours) FROM visit_billing_spine))::DECIMAL(38,10), 2)::DOUBLE
           AS spread_vs_overall
FROM (
    SELECT dimension, dimension_value, count(*) AS visits,
           round(avg(length_of_stay_hours)::DECIMAL(38,10), 2)::DOUBLE AS avg_los_hours,
           median(length_of_stay_hours::DOUBLE) AS median_los_hours
    FROM _spine_dimensions
    WHERE dimension NOT IN ('insurance_provider', 'billed_band')
    GROUP BY ALL
)
