WITH actuals AS (
    SELECT split_name, billed_band, unnest(['A', 'B']) AS model, unnest([risk_score, claim_status]) AS actual
    FROM _banded_spine JOIN _splits USING (visit_id)
), majority AS (
    SELECT model, actual AS commonest FROM actuals WHERE split_name = 'train' GROUP BY model, actual
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, actual) = 1
), answers AS (
    SELECT *, unnest(['majority', 'simple_rule']) AS candidate,
           unnest([commonest, if(model = 'A', 'Low', if(billed_band = '15k-30k', 'Rejected', 'Paid'))]) AS answer
    FROM actuals JOIN majority USING (model)
), per_class AS (
    SELECT model, candidate, split_name, class_name, is_costly, count(*) AS n,
           count(*) FILTER (actual = class_name) AS actual_rows, count(*) FILTER (answer = class_name) AS answer_rows,
           count(*) FILTER (actual = class_name AND answer = class_name) AS hits
    FROM answers JOIN _classes USING (model)
    GROUP BY ALL
)
SELECT model, candidate, split_name, max(n) AS split_rows, sum(hits) / max(n) AS accuracy,
       avg(hits / nullif(actual_rows, 0)) AS balanced_accuracy,
       avg(2 * hits / greatest(actual_rows + answer_rows, 1)) AS macro_f1,
       max(hits / greatest(actual_rows, 1)) FILTER (is_costly) AS costly_recall
FROM per_class
GROUP BY ALL
