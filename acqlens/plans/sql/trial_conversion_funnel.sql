-- Users per first-touch campaign who install, then start a trial, then purchase.
WITH users AS (
    SELECT f.user_id, f.first_touch_campaign_id AS campaign_id, f.first_install_at_utc AS installed_at,
           (SELECT min(event_at_utc) FROM attribution_events_clean e
            WHERE e.user_id = f.user_id AND e.event_type = 'trial_start' AND e.event_at_utc >= f.first_install_at_utc) AS trial_at
    FROM first_touch f
), steps AS (
    SELECT *, EXISTS (FROM attribution_events_clean e WHERE e.user_id = u.user_id AND e.event_type = 'purchase'
                      AND e.event_at_utc >= coalesce(u.trial_at, u.installed_at)) AS buys
    FROM users u
), counts AS (
    SELECT campaign_id, count(*) AS installed_users, count(trial_at) AS trial_users,
           count(*) FILTER (buys AND trial_at IS NOT NULL) AS paid_users,
           count(*) FILTER (buys AND trial_at IS NULL) AS direct_buyers
    FROM steps GROUP BY ALL
)
SELECT *, ((trial_users * 2000000000 + installed_users) // (2 * installed_users))::DECIMAL(29,0) * 0.000000001::DECIMAL(9,9) AS trial_rate,
       CASE WHEN trial_users > 0 THEN
           ((paid_users * 2000000000 + trial_users) // (2 * trial_users))::DECIMAL(29,0) * 0.000000001::DECIMAL(9,9) END AS paid_rate
FROM counts
