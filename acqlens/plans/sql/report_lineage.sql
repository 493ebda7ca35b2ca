-- Rows of each landing file behind each date and campaign of the report, by role.
WITH tiktok AS (SELECT *, CAST(stat_hour_local AS DATE) AS day FROM tiktok_spend_hourly_latest),
installs AS (
    SELECT user_id, CAST(event_at_local AS DATE) AS day, campaign_id, data_source, event_id
    FROM attribution_events_clean WHERE event_type = 'install'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_at_utc ASC NULLS FIRST, event_id ASC NULLS FIRST) = 1
), counted AS (
    SELECT user_id, 'event' AS role, event_id AS id, CAST(event_at_local AS DATE) AS day, data_source
    FROM attribution_events_clean WHERE event_type IN ('trial_start', 'purchase')
    UNION ALL
    SELECT user_id, 'transaction', transaction_id, CAST(created_at_local AS DATE), data_source FROM billing_transactions_clean
), traced AS (
    SELECT spend_date AS date, campaign_id, 'spend' AS role, data_source, 'm' || campaign_id AS id FROM meta_spend_latest
    UNION ALL
    SELECT spend_date, campaign_id, 'spend', data_source, 'g' || campaign_id FROM google_spend_latest
    UNION ALL
    SELECT day, campaign_id, 'spend', data_source, CAST(stat_hour_utc AS VARCHAR) FROM tiktok
    UNION ALL
    SELECT t.day, t.campaign_id, 'rate', r.data_source, r.currency
    FROM tiktok t JOIN forex_rates_latest r ON r.currency = t.currency AND r.rate_date = t.day WHERE t.currency <> 'USD'
    UNION ALL
    SELECT day, campaign_id, 'event', data_source, event_id FROM installs
    UNION ALL
    SELECT c.day, i.campaign_id, c.role, c.data_source, c.id FROM counted c JOIN installs i ON i.user_id = c.user_id
    UNION ALL
    SELECT c.day, i.campaign_id, 'first_touch', i.data_source, i.event_id FROM counted c JOIN installs i ON i.user_id = c.user_id
)
SELECT date, nullif(campaign_id, '(organic)') AS campaign_id, role, data_source,
       CAST(count(DISTINCT coalesce(id, '')) AS BIGINT) AS source_rows
FROM traced GROUP BY ALL
