-- Intraday TikTok report per UTC hour and TikTok campaign.
WITH campaigns AS (SELECT DISTINCT campaign_id FROM tiktok_spend_hourly_latest),
anchor AS (SELECT * FROM first_touch WHERE first_touch_campaign_id IN (SELECT campaign_id FROM campaigns)),
facts AS (
    SELECT h.stat_hour_utc, h.campaign_id,
           COALESCE(CASE WHEN h.currency = 'USD' THEN h.spend_native ELSE round(h.spend_native * f.usd_rate, 9) END, 0) AS spend_usd,
           0 AS installs, 0 AS trials, 0 AS purchases, 0 AS net_revenue
    FROM tiktok_spend_hourly_latest h
    LEFT JOIN forex_rates_latest f ON f.currency = h.currency AND f.rate_date = CAST(h.stat_hour_local AS DATE)
    UNION ALL
    SELECT date_trunc('hour', first_install_at_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC', first_touch_campaign_id, 0, 1, 0, 0, 0 FROM anchor
    UNION ALL
    SELECT date_trunc('hour', e.event_at_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC', a.first_touch_campaign_id, 0, 0,
           CASE WHEN e.event_type = 'trial_start' THEN 1 ELSE 0 END, CASE WHEN e.event_type = 'purchase' THEN 1 ELSE 0 END, 0
    FROM attribution_events_clean e JOIN anchor a ON e.user_id = a.user_id
    WHERE e.event_type IN ('trial_start', 'purchase')
    UNION ALL
    SELECT date_trunc('hour', b.created_at_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC', a.first_touch_campaign_id, 0, 0, 0, 0, b.amount_usd
    FROM billing_transactions_clean b JOIN anchor a ON b.user_id = a.user_id
), names AS (
    SELECT campaign_id, arg_max(campaign_name, (stat_hour_utc, campaign_name)) AS campaign_name
    FROM tiktok_spend_hourly_latest GROUP BY campaign_id
)
SELECT f.stat_hour_utc, f.campaign_id, n.campaign_name,
       CAST(sum(spend_usd) AS DECIMAL(22,9)) AS spend_usd, CAST(sum(installs) AS BIGINT) AS installs,
       CAST(sum(trials) AS BIGINT) AS trials, CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(sum(net_revenue) AS DECIMAL(22,9)) AS net_revenue
FROM facts f LEFT JOIN names n ON n.campaign_id = f.campaign_id
GROUP BY f.stat_hour_utc, f.campaign_id, n.campaign_name
