WITH examined AS (
    SELECT id, model, predicted_class, tick
    FROM (SELECT *, epoch_us(ts) // 21600000000 AS slot, max(slot) OVER () + 1 AS last_tick FROM prediction_log),
         unnest(generate_series(slot + 1, least(slot + 28, last_tick))) AS ticks(tick)
), runs AS (
    SELECT model, tick, count(*) AS window_n FROM examined GROUP BY ALL
), sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS last
    FROM _frame_cells JOIN _model_inputs USING (feature)
    WHERE split_name = 'test' AND model = 'B' AND is_number AND x IS NOT NULL
    GROUP BY feature HAVING count(DISTINCT x) > 10
), cuts AS (
    SELECT feature, list_distinct([d FOR d IN [
        xs[last * k // 10 + 1] + (xs[(last * k + 9) // 10 + 1] - xs[last * k // 10 + 1]) * (last * k % 10) / 10
        FOR k IN range(1, 10)] IF d > xs[1] AND d < xs[-1]]) AS edges
    FROM sorted
), bucketed AS (
    SELECT id, feature,
           CASE WHEN edges IS NOT NULL THEN len([e FOR e IN edges IF e <= x + abs(x) * 1e-14])::VARCHAR
                WHEN is_number THEN x::VARCHAR ELSE cell END AS bucket
    FROM (
        SELECT id, feature, cell, x FROM _payload_cells
        UNION ALL
        SELECT NULL, feature, cell, x FROM _frame_cells WHERE split_name = 'test' AND cell IS NOT NULL
    ) JOIN _model_inputs USING (feature) LEFT JOIN cuts USING (feature)
    WHERE model = 'B'
), reference AS (
    SELECT model, feature, bucket, count(*) AS n
    FROM bucketed JOIN _model_inputs USING (feature) WHERE id IS NULL GROUP BY ALL
    UNION ALL
    SELECT model, feature, unnest(range(len(edges) + 1))::VARCHAR, 0 FROM cuts JOIN _model_inputs USING (feature)
    UNION ALL
    SELECT model, 'mix', class_name, count(id)
    FROM _classes LEFT JOIN (
        SELECT id, model, predicted_class AS class_name
        FROM prediction_log JOIN _splits USING (visit_id) ANTI JOIN _last_week USING (id)
        WHERE split_name = 'test'
    ) USING (model, class_name)
    GROUP BY ALL
), sides AS (
    SELECT model, tick, feature, bucket, n AS before, 0 AS now FROM runs JOIN reference USING (model)
    UNION ALL
    SELECT model, tick, feature, bucket, 0, 1 FROM examined JOIN bucketed USING (id)
    UNION ALL
    SELECT model, tick, 'mix', class_name, 0, 1
    FROM examined JOIN _classes USING (model) WHERE class_name = predicted_class
), shares AS (
    SELECT model, tick, feature, sum(before) AS n, sum(now) AS m,
           (n + 0.5) / sum(n + 0.5) OVER (PARTITION BY model, tick, feature) AS r,
           (m + 0.5) / sum(m + 0.5) OVER (PARTITION BY model, tick, feature) AS c
    FROM sides
    GROUP BY model, tick, feature, bucket
), drift AS (
    SELECT model, tick, max(psi) FILTER (feature <> 'mix') AS max_feature_psi,
           count(*) FILTER (feature <> 'mix' AND psi > 0.25) AS drifted_features,
           max(psi) FILTER (feature = 'mix') AS prediction_psi, bool_or(psi >= 0.10 AND psi < 0.25) AS moderate
    FROM (
        SELECT model, tick, feature, sum((c - r) * ln(c / r)) AS psi
        FROM shares GROUP BY model, tick, feature HAVING feature = 'mix' OR (sum(n) > 0 AND sum(m) > 0)
    )
    GROUP BY ALL
), gate AS (
    SELECT model, tick, count(DISTINCT request_id) FILTER (offends) / count(*) AS gate_fail_rate
    FROM examined JOIN (SELECT id, request_id, bool_or(broken) AS offends FROM _gate_results GROUP BY ALL) USING (id)
    GROUP BY ALL
), recall AS (
    SELECT model, tick, ifnull(avg(flag::INT) FILTER (rejected), 0) AS recall_rate
    FROM examined JOIN _claim_outcomes USING (id, model)
    GROUP BY ALL
)
SELECT model, to_timestamp(tick * 21600) AS tick_ts, window_n, max_feature_psi, drifted_features, prediction_psi,
       gate_fail_rate, recall_rate,
       CASE WHEN drifted_features > 0 OR prediction_psi > 0.20 OR gate_fail_rate > 0.01 OR recall_rate < 0.52
                THEN 'ALERT'
            WHEN moderate THEN 'WARN' ELSE 'OK' END AS run_status
FROM runs JOIN drift USING (model, tick) LEFT JOIN gate USING (model, tick) LEFT JOIN recall USING (model, tick)
