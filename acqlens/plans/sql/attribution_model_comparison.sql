-- Net revenue per campaign when the first or the latest install before the charge gets the credit.
WITH paid AS (
    SELECT b.user_id, b.amount_usd, f.first_touch_campaign_id AS first_campaign, b.transaction_id,
           CASE WHEN b.type = 'refund' AND c.transaction_id IS NOT NULL THEN c.created_at_utc ELSE b.created_at_utc END AS at
    FROM billing_transactions_clean b JOIN first_touch f ON f.user_id = b.user_id
    LEFT JOIN billing_transactions_clean c ON c.transaction_id = b.original_transaction_id AND c.type = 'charge'
), touched AS (
    SELECT p.amount_usd, p.first_campaign,
           CASE WHEN e.event_id IS NULL THEN p.first_campaign ELSE e.campaign_id END AS last_campaign
    FROM paid p LEFT JOIN attribution_events_clean e
        ON e.user_id = p.user_id AND e.event_type = 'install' AND e.event_at_utc <= p.at
    QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY e.event_at_utc DESC NULLS LAST, e.event_id DESC) = 1
), sides AS (
    SELECT first_campaign AS campaign_id, amount_usd AS f, 0 AS l FROM touched
    UNION ALL
    SELECT last_campaign, 0, amount_usd FROM touched
)
SELECT campaign_id, ifnull(sum(f), 0)::DECIMAL(22,9) AS first_touch_revenue, ifnull(sum(l), 0)::DECIMAL(22,9) AS last_touch_revenue,
       (ifnull(sum(l), 0) - ifnull(sum(f), 0))::DECIMAL(22,9) AS revenue_shift
FROM sides GROUP BY campaign_id
