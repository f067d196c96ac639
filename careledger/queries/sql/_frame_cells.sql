-- One row per visit and feature frame column, as text and, where it is one, as a number.
SELECT visit_id, split_name, feature, cell, try_cast(cell AS DOUBLE) AS x
FROM (SELECT visit_id, COLUMNS(* EXCLUDE visit_id)::VARCHAR FROM feature_frame_build)
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE visit_id)))
JOIN _splits USING (visit_id)
