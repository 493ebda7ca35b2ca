-- Freshness status of every feed at the end of each day from 2026-02-16 to 2026-05-18 (UTC).
WITH data_times AS (
    SELECT 'meta_spend_export' AS feed, load_epoch, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC' AS t, 86400 AS warn_s FROM meta_spend_export
    UNION ALL SELECT 'tiktok_spend_hourly', load_epoch, stat_hour_utc, 3600 FROM tiktok_spend_hourly
    UNION ALL SELECT 'google_ads_spend', load_epoch, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC', 86400 FROM google_ads_spend
    UNION ALL SELECT 'attribution_events', load_epoch, received_at_utc, 3600 FROM attribution_events
    UNION ALL SELECT 'billing_transactions', load_epoch, created_at_utc, 3600 FROM billing_transactions
    UNION ALL SELECT 'forex_rates', load_epoch, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC', 86400 FROM forex_rates
    UNION ALL SELECT 'platform_daily_totals', load_epoch, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC', 86400 FROM platform_daily_totals
), feeds AS (SELECT DISTINCT feed, warn_s FROM data_times),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-16', DATE '2026-05-18', INTERVAL 1 DAY)) AS DATE) AS as_of_date),
grid AS (
    SELECT f.feed, f.warn_s, d.as_of_date,
           (CAST(epoch(CAST(d.as_of_date AS TIMESTAMP)) AS BIGINT) + 86399) AS as_of_s
    FROM feeds f, days d
), newest AS (
    SELECT g.feed, g.warn_s, g.as_of_date, g.as_of_s, max(t.t) AS newest_at
    FROM grid g LEFT JOIN data_times t ON t.feed = g.feed AND t.load_epoch <= g.as_of_s
    GROUP BY ALL
), aged AS (
    SELECT *, g_as_of_us - epoch_us(newest_at) AS age_us FROM (SELECT *, as_of_s * 1000000 AS g_as_of_us FROM newest)
)
SELECT feed, as_of_date, newest_at, CAST(floor(age_us / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN age_us IS NULL OR age_us > 2 * CAST(warn_s AS BIGINT) * 1000000 THEN 'error'
            WHEN age_us > CAST(warn_s AS BIGINT) * 1000000 THEN 'warn' ELSE 'pass' END AS status
FROM aged
