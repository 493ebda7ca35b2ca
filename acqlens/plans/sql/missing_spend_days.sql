-- Days without rows inside each spend feed's own range.
WITH dates AS (
    SELECT DISTINCT 'meta' AS feed, spend_date FROM meta_spend_latest WHERE spend_date IS NOT NULL
    UNION ALL SELECT DISTINCT 'google', spend_date FROM google_spend_latest WHERE spend_date IS NOT NULL
    UNION ALL SELECT DISTINCT 'tiktok', spend_date FROM tiktok_spend_daily_native WHERE spend_date IS NOT NULL
), spans AS (SELECT feed, min(spend_date) AS lo, max(spend_date) AS hi FROM dates GROUP BY feed),
calendar AS (SELECT feed, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans)
SELECT c.feed, c.missing_date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM dates d WHERE d.feed = c.feed AND d.spend_date = c.missing_date)
