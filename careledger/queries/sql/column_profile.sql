WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM _banded_spine)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *,
           regexp_matches(column_name, '(_id|^age|_flag|_hours|_amount|_days|_ratio)$') AS is_number,
           if(is_number, try_cast(cell AS DOUBLE), NULL) AS x
    FROM cells
), commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_rows
    FROM typed
    WHERE NOT is_number AND cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS n_missing,
       round((100 * n_missing / row_count)::DECIMAL(38,10), 3)::DOUBLE AS pct_missing,
       if(column_name = 'approved_ratio', NULL, count(DISTINCT cell)) AS n_unique,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       round(min(x)::DECIMAL(18,2) + avg(above_min)::DECIMAL(28,8), 2)::DOUBLE AS mean_value,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
       round(stddev_samp(above_min), 2) AS std_value,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE round(skewness(above_min), 3) END
           AS skew_value,
       top_value, round((100 * top_rows / row_count)::DECIMAL(38,10), 2)::DOUBLE AS top_share_pct
FROM (SELECT *, x - (min(x) OVER (PARTITION BY column_name))::DECIMAL(18,2) AS above_min FROM typed)
LEFT JOIN commonest USING (column_name)
GROUP BY column_name, top_value, top_rows
