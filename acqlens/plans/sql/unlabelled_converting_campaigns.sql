-- Campaigns with report rows but no channel.
SELECT m.campaign_id, CAST(sum(installs) AS BIGINT) AS installs, CAST(sum(trials) AS BIGINT) AS trials,
       CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(net_revenue) AS DECIMAL(22,9)) AS net_revenue,
       CAST(sum(spend_usd) AS DECIMAL(22,9)) AS spend_usd, min(date) AS first_date, max(date) AS last_date,
       bool_or(m.campaign_id IN (SELECT campaign_id FROM campaign_channel_map)) AS has_spend
FROM marketing_performance_daily m WHERE m.campaign_id IS NOT NULL AND m.channel IS NULL GROUP BY m.campaign_id
