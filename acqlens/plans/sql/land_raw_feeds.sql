-- One row per (feed, load): load day, rows and files.
WITH loads AS (
    SELECT 'meta_spend_export' AS feed, load_epoch, load_date, data_source FROM meta_spend_export
    UNION ALL SELECT 'tiktok_spend_hourly', load_epoch, load_date, data_source FROM tiktok_spend_hourly
    UNION ALL SELECT 'google_ads_spend', load_epoch, load_date, data_source FROM google_ads_spend
    UNION ALL SELECT 'attribution_events', load_epoch, load_date, data_source FROM attribution_events
    UNION ALL SELECT 'billing_transactions', load_epoch, load_date, data_source FROM billing_transactions
    UNION ALL SELECT 'forex_rates', load_epoch, load_date, data_source FROM forex_rates
    UNION ALL SELECT 'platform_daily_totals', load_epoch, load_date, data_source FROM platform_daily_totals
)
SELECT feed, load_epoch, max(load_date) AS load_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT data_source) AS BIGINT) AS file_count
FROM loads GROUP BY feed, load_epoch
