-- Reconciliation totals per platform.
SELECT platform, CAST(sum(spend_ours) AS DECIMAL(22,9)) AS spend_ours, CAST(sum(spend_truth) AS DECIMAL(22,9)) AS spend_truth,
       CAST(sum(diff) AS DECIMAL(22,9)) AS diff, CAST(count(*) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE diff_pct > 0.005) AS BIGINT) AS days_over_tolerance
FROM spend_reconciliation GROUP BY platform
