WITH edges AS (
    SELECT model, class_name, quantile_cont(score, [0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875]) AS edges
    FROM _class_outcomes
    GROUP BY ALL
    HAVING count(*) FILTER (positive) >= 8
)
SELECT model, class_name, len([edge FOR edge IN edges IF edge < score - 1e-12])::INTEGER AS bin_no,
       count(*) AS bin_rows, avg(score) AS mean_predicted, avg(positive::INT) AS observed_freq
FROM _class_outcomes JOIN edges USING (model, class_name)
GROUP BY model, class_name, bin_no
