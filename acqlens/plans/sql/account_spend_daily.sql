-- USD spend per day, feed and account before labelling.
SELECT spend_date, feed, account_id, CAST(COALESCE(sum(spend_usd), 0) AS DECIMAL(22,9)) AS spend_usd,
       CAST(count(*) FILTER (WHERE spend_usd IS NULL) AS BIGINT) AS unconverted_rows,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns
FROM (
    SELECT spend_date, 'meta' AS feed, account_id, campaign_id, spend_usd FROM meta_spend_latest
    UNION ALL SELECT spend_date, 'google', account_id, campaign_id, spend_usd FROM google_spend_latest
    UNION ALL SELECT spend_date, 'tiktok', account_id, campaign_id, spend_usd FROM tiktok_spend_usd
) GROUP BY ALL
