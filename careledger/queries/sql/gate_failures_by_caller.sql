SELECT client_host, count(DISTINCT id) AS checked_rows, count(DISTINCT id) FILTER (broken) AS offending_rows,
       offending_rows / checked_rows AS offending_share,
       (count(DISTINCT rule_name) FILTER (broken))::INTEGER AS rules_broken,
       first(rule_name ORDER BY offences DESC, rule_name) FILTER (broken) AS top_rule,
       min(ts) FILTER (broken) AS first_offence_ts, max(ts) FILTER (broken) AS last_offence_ts
FROM (SELECT *, count(*) FILTER (broken) OVER (PARTITION BY client_host, rule_name) AS offences FROM _gate_results)
GROUP BY client_host
