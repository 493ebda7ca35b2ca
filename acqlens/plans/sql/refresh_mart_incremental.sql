-- The report rows of the refreshed window: 2026-05-04 minus a 3-day lookback through 2026-05-17.
SELECT * FROM marketing_performance_daily
WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-17'
ORDER BY date, channel NULLS FIRST, campaign_id NULLS FIRST
