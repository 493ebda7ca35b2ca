-- Freshness of each feed at 2026-05-18 06:00 UTC.
WITH newest AS (
    SELECT 'meta_spend_export' AS feed, max(CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC') AS newest_at, 86400 AS warn_s FROM meta_spend_export
    UNION ALL SELECT 'tiktok_spend_hourly', max(stat_hour_utc), 3600 FROM tiktok_spend_hourly
    UNION ALL SELECT 'google_ads_spend', max(CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC'), 86400 FROM google_ads_spend
    UNION ALL SELECT 'attribution_events', max(received_at_utc), 3600 FROM attribution_events
    UNION ALL SELECT 'billing_transactions', max(created_at_utc), 3600 FROM billing_transactions
    UNION ALL SELECT 'forex_rates', max(CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC'), 86400 FROM forex_rates
    UNION ALL SELECT 'platform_daily_totals', max(CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC'), 86400 FROM platform_daily_totals
), aged AS (
    SELECT feed, newest_at, warn_s,
           epoch_us(TIMESTAMPTZ '2026-05-18 06:00:00+00') - epoch_us(newest_at) AS age_us
    FROM newest
)
SELECT feed, newest_at, CAST(floor(age_us / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN age_us IS NULL OR age_us > 2 * CAST(warn_s AS BIGINT) * 1000000 THEN 'error'
            WHEN age_us > CAST(warn_s AS BIGINT) * 1000000 THEN 'warn' ELSE 'pass' END AS status
FROM aged
