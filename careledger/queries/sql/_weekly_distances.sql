-- The exact distances that the weekly backfill estimates.
WITH weekly AS (
    SELECT id, model, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start
    FROM prediction_log
    WHERE request_payload IS NOT NULL
), wanted AS (
    SELECT DISTINCT model, week_start, feature FROM weekly JOIN _model_inputs USING (model) WHERE is_number
), reference AS (
    SELECT DISTINCT feature, x, cume_dist() OVER (PARTITION BY feature ORDER BY x) AS share
    FROM _frame_cells
    WHERE split_name = 'test' AND x IS NOT NULL
), seen AS (
    SELECT model, week_start, feature, x, cume_dist() OVER rising AS share_through,
           (rank() OVER rising - 1) / count(*) OVER (PARTITION BY model, week_start, feature) AS share_below
    FROM _payload_cells JOIN weekly USING (id, model)
    WHERE x IS NOT NULL
    WINDOW rising AS (PARTITION BY model, week_start, feature ORDER BY x)
), gaps AS (
    SELECT seen.*,
           greatest(abs(share_through - ifnull(through.share, 0)), abs(share_below - ifnull(below.share, 0))) AS gap
    FROM seen
    ASOF LEFT JOIN reference AS through ON seen.feature = through.feature AND seen.x >= through.x
    ASOF LEFT JOIN reference AS below ON seen.feature = below.feature AND seen.x > below.x
)
SELECT model, week_start, feature, count(x) AS current_n, max(gap) AS ks_estimate
FROM wanted LEFT JOIN gaps USING (model, week_start, feature)
GROUP BY ALL
