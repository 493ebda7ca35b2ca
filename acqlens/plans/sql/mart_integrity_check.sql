-- Report totals against upstream totals.
WITH m AS (SELECT * FROM marketing_performance_daily),
pairs AS (
    SELECT 'spend_usd' AS measure, (SELECT COALESCE(sum(spend_usd), 0) FROM m) AS mart_total,
           (SELECT COALESCE(sum(spend_usd), 0) FROM spend_daily) AS upstream_total
    UNION ALL SELECT 'installs', (SELECT COALESCE(sum(installs), 0) FROM m), (SELECT COALESCE(sum(installs), 0) FROM events_daily)
    UNION ALL SELECT 'trials', (SELECT COALESCE(sum(trials), 0) FROM m), (SELECT COALESCE(sum(trials), 0) FROM events_daily)
    UNION ALL SELECT 'purchases', (SELECT COALESCE(sum(purchases), 0) FROM m), (SELECT COALESCE(sum(purchases), 0) FROM events_daily)
    UNION ALL SELECT 'gross_revenue', (SELECT COALESCE(sum(gross_revenue), 0) FROM m), (SELECT COALESCE(sum(gross_revenue), 0) FROM revenue_daily)
    UNION ALL SELECT 'refund_amount', (SELECT COALESCE(sum(refund_amount), 0) FROM m), (SELECT COALESCE(sum(refund_amount), 0) FROM revenue_daily)
    UNION ALL SELECT 'net_revenue', (SELECT COALESCE(sum(net_revenue), 0) FROM m), (SELECT COALESCE(sum(net_revenue), 0) FROM revenue_daily)
)
SELECT measure, CAST(mart_total AS DECIMAL(38,9)) AS mart_total, CAST(upstream_total AS DECIMAL(38,9)) AS upstream_total,
       CAST(mart_total - upstream_total AS DECIMAL(38,9)) AS difference,
       CASE WHEN mart_total = upstream_total THEN 'pass' ELSE 'fail' END AS status
FROM pairs
