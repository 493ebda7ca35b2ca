-- TikTok currency-days without a rate.
SELECT d.currency, d.spend_date, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(d.spend_native) AS DECIMAL(22,9)) AS spend_native
FROM tiktok_spend_daily_native d
WHERE d.currency IS DISTINCT FROM 'USD'
  AND NOT EXISTS (SELECT 1 FROM forex_rates_latest f WHERE f.currency = d.currency AND f.rate_date = d.spend_date)
GROUP BY d.currency, d.spend_date
