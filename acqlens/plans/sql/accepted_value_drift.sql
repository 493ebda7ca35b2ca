-- Raw values outside the enumerated domains, NULL included.
SELECT 'attribution_events' AS table_name, 'event_type' AS column_name, event_type AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM attribution_events WHERE event_type IS NULL OR event_type NOT IN ('install', 'trial_start', 'purchase') GROUP BY event_type
UNION ALL
SELECT 'billing_transactions', 'type', type, CAST(count(*) AS BIGINT)
FROM billing_transactions WHERE type IS NULL OR type NOT IN ('charge', 'refund') GROUP BY type
UNION ALL
SELECT 'tiktok_spend_hourly', 'currency', currency, CAST(count(*) AS BIGINT)
FROM tiktok_spend_hourly WHERE currency IS NULL OR currency NOT IN ('USD', 'EUR') GROUP BY currency
UNION ALL
SELECT 'platform_daily_totals', 'platform', platform, CAST(count(*) AS BIGINT)
FROM platform_daily_totals WHERE platform IS NULL OR platform NOT IN ('meta', 'tiktok', 'google') GROUP BY platform
