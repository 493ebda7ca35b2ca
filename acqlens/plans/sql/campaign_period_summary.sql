-- Whole-period totals per (campaign, channel).
WITH s AS (
    SELECT campaign_id, channel, max(platform) AS platform, max(campaign_name) AS campaign_name,
           min(date) AS first_date, max(date) AS last_date,
           CAST(sum(spend_usd) AS DECIMAL(22,9)) AS spend_usd, CAST(sum(installs) AS BIGINT) AS installs,
           CAST(sum(trials) AS BIGINT) AS trials, CAST(sum(purchases) AS BIGINT) AS purchases,
           CAST(sum(gross_revenue) AS DECIMAL(22,9)) AS gross_revenue, CAST(sum(refund_amount) AS DECIMAL(22,9)) AS refund_amount,
           CAST(sum(net_revenue) AS DECIMAL(22,9)) AS net_revenue
    FROM marketing_performance_daily GROUP BY campaign_id, channel
), scaled AS (
    SELECT *, CAST(spend_usd * 1000000000 AS HUGEINT) AS s9, CAST(net_revenue * 1000000000 AS HUGEINT) AS n9,
           CAST(purchases AS HUGEINT) * 1000000000 AS p9 FROM s
)
SELECT campaign_id, channel, platform, campaign_name, first_date, last_date, spend_usd, installs, trials, purchases,
       gross_revenue, refund_amount, net_revenue,
       CASE WHEN p9 = 0 THEN NULL ELSE CAST(sign(s9) * ((2 * abs(s9) * 1000000000 + p9) // (2 * p9)) AS DECIMAL(29,0))
            * CAST(0.000000001 AS DECIMAL(9,9)) END AS cac,
       CASE WHEN s9 = 0 THEN NULL ELSE CAST(sign(n9) * sign(s9) * ((2 * abs(n9) * 1000000000 + abs(s9)) // (2 * abs(s9))) AS DECIMAL(29,0))
            * CAST(0.000000001 AS DECIMAL(9,9)) END AS roas
FROM scaled
