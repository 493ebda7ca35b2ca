-- Clean events of users without a first touch.
SELECT event_id, user_id, event_type FROM attribution_events_clean e
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM first_touch f WHERE f.user_id = e.user_id)
