-- Campaigns reported under two or more names.
WITH rows AS (
    SELECT 'meta' AS feed, campaign_id, campaign_name, CAST(spend_date AS TIMESTAMP) AS period, spend_date AS day FROM meta_spend_latest
    UNION ALL SELECT 'google', campaign_id, campaign_name, CAST(spend_date AS TIMESTAMP), spend_date FROM google_spend_latest
    UNION ALL SELECT 'tiktok', campaign_id, campaign_name, timezone('UTC', stat_hour_utc), CAST(timezone('UTC', stat_hour_utc) AS DATE)
    FROM tiktok_spend_hourly_latest
)
SELECT feed, campaign_id, CAST(count(DISTINCT campaign_name) AS BIGINT) AS names,
       arg_min(campaign_name, period) FILTER (WHERE campaign_name IS NOT NULL) AS first_name,
       arg_max(campaign_name, (period, campaign_name)) FILTER (WHERE campaign_name IS NOT NULL) AS last_name,
       min(day) AS first_seen, max(day) AS last_seen
FROM rows GROUP BY feed, campaign_id HAVING count(DISTINCT campaign_name) >= 2
