WITH sums AS (
    SELECT model, count(*) AS matched_rows, count(*) FILTER (costly) AS costly_rows, count(*) FILTER (flag) AS flagged,
           count(*) FILTER (flag AND costly) AS caught, sum(if(flag AND costly, leakage_amount, 0)) AS leakage,
           greatest(max(visit_date) - min(visit_date), 1) / 30.44 AS months, if(model = 'B', 1, NULL) AS if_claims
    FROM (
        SELECT *, actual_class IN ('High', 'Rejected') AS costly, p_costly >= 0.19::DOUBLE AS flag
        FROM predictions_with_outcomes SEMI JOIN _last_week USING (id)
    )
    GROUP BY model
)
SELECT model, matched_rows, costly_rows / matched_rows AS costly_share,
       if_claims * caught / greatest(costly_rows, 1) AS recall_rate,
       if_claims * caught / greatest(flagged, 1) AS precision_rate,
       recall_rate - 0.62 AS recall_delta, (recall_rate < 0.52) IS TRUE AS recall_breach,
       if_claims * flagged / months AS alerts_per_month,
       if_claims * (0.4 * leakage - 1500 * flagged) / months AS net_per_month
FROM sums
