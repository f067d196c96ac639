SELECT id, model, feature, cell, try_cast(cell AS DOUBLE) AS x
FROM (
    SELECT id, model, COLUMNS(* EXCLUDE (id, model, request_id, defaults_applied))::VARCHAR
    FROM _assembled_inputs
    WHERE id IS NOT NULL
) UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (id, model))))
