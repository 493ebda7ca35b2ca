-- Purchases and distinct buyers per day and first-touch campaign.
SELECT CAST(e.event_at_local AS DATE) AS event_date, f.first_touch_campaign_id AS campaign_id,
       CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT e.user_id) AS BIGINT) AS buyers
FROM attribution_events_clean e JOIN first_touch f ON e.user_id = f.user_id
WHERE e.event_type = 'purchase' GROUP BY ALL
