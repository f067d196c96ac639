WITH cents AS (
    SELECT *
    FROM (
        SELECT (COLUMNS(['length_of_stay_hours', 'billed_amount', 'billing_lag_days']) * 100)::BIGINT
        FROM visit_billing_spine
    ) UNPIVOT (x FOR field_name IN (COLUMNS(*)))
), bins AS (
    SELECT field_name, min(x) - if(min(x) = max(x), 50, 0) AS low, greatest(max(x) - min(x), 0) AS spread,
           if(spread = 0, 100, spread) AS width, unnest(range(60))::INTEGER AS bin_no
    FROM cents
    GROUP BY field_name
)
SELECT bins.field_name, bin_no,
       round((low + width * bin_no / 60) / 100, 6) AS bin_low,
       round((low + width * (bin_no + 1) / 60) / 100, 6) AS bin_high,
       count_if((x - low) * 60 >= width * bin_no AND (bin_no = 59 OR (x - low) * 60 < width * (bin_no + 1)))::BIGINT
           AS visits
FROM bins JOIN cents USING (field_name)
GROUP BY ALL
