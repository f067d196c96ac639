WITH gaps AS (
    SELECT model, feature, is_current,
           count(*) FILTER (is_current) OVER so_far / nullif(count(*) FILTER (is_current) OVER whole, 0)
           - count(*) FILTER (NOT is_current) OVER so_far / nullif(count(*) FILTER (NOT is_current) OVER whole, 0)
               AS gap
    FROM _drift_sides
    WHERE is_number
    WINDOW whole AS (PARTITION BY model, feature), so_far AS (PARTITION BY model, feature ORDER BY x)
), distances AS (
    SELECT model, feature, count(*) FILTER (NOT is_current) AS reference_n, count(*) FILTER (is_current) AS current_n,
           max(abs(gap)) AS ks_stat, ks_stat * ks_stat * reference_n * current_n / (reference_n + current_n) AS z
    FROM gaps
    GROUP BY model, feature
)
SELECT * EXCLUDE (z),
       if(z < 0.01, 1, round(list_sum([2 * (-1) ** (k + 1) * exp(-2 * k * k * z) FOR k IN range(1, 201)]), 6))
           AS p_value,
       CASE WHEN p_value < 0.05 THEN 'significant' WHEN p_value IS NOT NULL THEN 'stable' END AS band
FROM distances
