WITH train AS (
    SELECT *, median(x) OVER (PARTITION BY feature) AS fill
    FROM _frame_cells JOIN _model_inputs USING (feature)
    WHERE split_name = 'train' AND model = 'B'
)
SELECT feature, NULL::VARCHAR AS level_value, b_only, count(x) AS train_rows, fill AS fill_value,
       avg(ifnull(x, fill)) AS center_value,
       if(min(x) < max(x), stddev_pop(ifnull(x, fill)), 1) AS scale_value, false AS is_rare
FROM train
WHERE is_number
GROUP BY feature, b_only, fill
UNION ALL
SELECT feature, cell, b_only, count(*), NULL, NULL, NULL, count(*) < 20
FROM train
WHERE NOT is_number
GROUP BY feature, cell, b_only
