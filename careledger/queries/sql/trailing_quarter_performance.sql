WITH claims AS (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS day FROM _claim_outcomes), quarters AS (
    SELECT as_of_date, claims.*,
           len([edge FOR edge IN [0.10, 0.15, 0.20, 0.25, 0.30, 0.35]::DOUBLE[] IF edge <= p_costly]) AS bin
    FROM (SELECT DISTINCT day AS as_of_date FROM claims) JOIN claims ON day BETWEEN as_of_date - 89 AND as_of_date
), errors AS (
    SELECT as_of_date, max(error) AS calibration_error
    FROM (
        SELECT as_of_date, bin, abs(avg(p_costly) - avg(rejected::INT)) AS error
        FROM quarters WHERE bin BETWEEN 1 AND 5 GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT as_of_date, count(*) AS quarter_rows, count(*) FILTER (rejected) AS rejected_rows,
       avg(flag::INT) FILTER (rejected) AS recall_rate, calibration_error,
       (recall_rate < 0.52) IS TRUE AS recall_trigger,
       (round(calibration_error, 9) > 0.10) IS TRUE AS calibration_trigger
FROM quarters LEFT JOIN errors USING (as_of_date)
GROUP BY as_of_date, calibration_error
