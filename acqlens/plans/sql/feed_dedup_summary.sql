-- Raw rows, kept rows and multi-row keys per feed.
WITH k AS (
    SELECT 'meta_spend_export' AS feed, count(*) AS n FROM meta_spend_export GROUP BY date, struct_extract(campaign, 'id')
    UNION ALL SELECT 'tiktok_spend_hourly', count(*) FROM tiktok_spend_hourly GROUP BY stat_hour_utc, campaign_id
    UNION ALL SELECT 'google_ads_spend', count(*) FROM google_ads_spend GROUP BY date, campaign_id
    UNION ALL SELECT 'attribution_events', count(*) FROM attribution_events GROUP BY event_id
    UNION ALL SELECT 'billing_transactions', count(*) FROM billing_transactions GROUP BY transaction_id
    UNION ALL SELECT 'forex_rates', count(*) FROM forex_rates GROUP BY date, currency
    UNION ALL SELECT 'platform_daily_totals', count(*) FROM platform_daily_totals GROUP BY date, platform
)
SELECT feed, CAST(sum(n) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS kept_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS dropped_rows, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS multi_version_keys
FROM k GROUP BY feed
