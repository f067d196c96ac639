WITH claims AS (
    SELECT id, actual_class, any_value(class_name) FILTER (predicted) AS label,
           CASE WHEN max(score) FILTER (class_name = 'Rejected') >= 0.19::DOUBLE THEN 'Rejected'
                ELSE first(class_name ORDER BY score DESC, class_name) FILTER (class_name <> 'Rejected')
           END AS operating
    FROM _class_outcomes
    WHERE model = 'B'
    GROUP BY id, actual_class
), cells AS (
    SELECT actual.class_name AS actual_class, assigned.class_name AS assigned_class
    FROM _classes AS actual JOIN _classes AS assigned USING (model)
    WHERE model = 'B'
)
SELECT actual_class, assigned_class,
       count(*) FILTER (operating = assigned_class) AS by_threshold,
       count(*) FILTER (label = assigned_class) AS by_label
FROM cells LEFT JOIN claims USING (actual_class)
GROUP BY actual_class, assigned_class
