WITH sorted AS (
    SELECT model, feature, list(x ORDER BY x) AS xs, count(*) - 1 AS last
    FROM _drift_sides WHERE is_number AND NOT is_current GROUP BY model, feature HAVING count(DISTINCT x) > 10
), deciles AS (
    SELECT *, [xs[last * k // 10 + 1] + (xs[(last * k + 9) // 10 + 1] - xs[last * k // 10 + 1]) * (last * k % 10) / 10
               FOR k IN range(1, 10)] AS deciles
    FROM sorted
), cuts AS (
    SELECT model, feature, list_distinct([d FOR d IN deciles IF d > xs[1] AND d < xs[-1]]) AS edges FROM deciles
), members AS (
    SELECT model, feature, is_current,
           if(edges IS NULL, cell, len([e FOR e IN edges IF e <= x + abs(x) * 1e-14])::VARCHAR) AS bucket
    FROM _drift_sides LEFT JOIN cuts USING (model, feature)
    UNION ALL
    SELECT model, feature, NULL, unnest(range(len(edges) + 1))::VARCHAR FROM cuts
), shares AS (
    SELECT model, feature, count(*) FILTER (NOT is_current) AS before, count(*) FILTER (is_current) AS now,
           (before + 0.5) / sum(before + 0.5) OVER (PARTITION BY model, feature) AS r,
           (now + 0.5) / sum(now + 0.5) OVER (PARTITION BY model, feature) AS c
    FROM members
    GROUP BY model, feature, bucket
)
SELECT model, feature, sum(before)::BIGINT AS reference_n, sum(now)::BIGINT AS current_n,
       if(reference_n > 0 AND current_n > 0, sum((c - r) * ln(c / r)), NULL) AS psi,
       CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'moderate' WHEN psi IS NOT NULL THEN 'significant'
            ELSE 'unknown' END AS band
FROM shares
GROUP BY model, feature
