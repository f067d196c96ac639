-- The non-null values of every input of each active model, in the test split and in the last week.
WITH active AS (SELECT * FROM _model_inputs SEMI JOIN _last_week USING (model))
SELECT model, feature, is_number, is_current, if(is_number, x::VARCHAR, cell) AS cell, if(is_number, x, NULL) AS x
FROM active LEFT JOIN (
    SELECT unnest(['A', 'B']) AS model, feature, false AS is_current, cell, x
    FROM _frame_cells
    WHERE split_name = 'test' AND cell IS NOT NULL
    UNION ALL
    SELECT model, feature, true, cell, x FROM _payload_cells SEMI JOIN _last_week USING (id)
) USING (model, feature)
