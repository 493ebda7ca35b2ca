-- Device ids with 10 installs or more, what they convert and who is credited.
WITH shared AS (
    SELECT user_id, count(*) AS installs, count(DISTINCT coalesce('paid ' || campaign_id, 'organic')) AS install_campaigns
    FROM attribution_events_clean WHERE event_type = 'install' AND user_id IS NOT NULL
    GROUP BY user_id HAVING count(*) >= 10
), counted AS (
    SELECT s.*, (SELECT first_touch_campaign_id FROM first_touch f WHERE f.user_id = s.user_id) AS credited_campaign_id,
           (SELECT count(*) FROM attribution_events_clean e WHERE e.user_id = s.user_id AND event_type = 'trial_start') AS trials,
           (SELECT count(*) FROM attribution_events_clean e WHERE e.user_id = s.user_id AND event_type = 'purchase') AS purchases,
           (SELECT sum(amount_usd) FROM billing_transactions_clean b WHERE b.user_id = s.user_id) AS net,
           (SELECT sum(purchases)::HUGEINT FROM events_daily) AS n
    FROM shared s
)
SELECT user_id, installs, install_campaigns, credited_campaign_id, trials, purchases,
       ifnull(net, 0)::DECIMAL(22,9) AS net_revenue,
       CASE WHEN n > 0 THEN ((purchases::HUGEINT * 2000000000 + n) // (2 * n))::DECIMAL(29,0) * 0.000000001::DECIMAL(9,9) END AS purchase_share
FROM counted
