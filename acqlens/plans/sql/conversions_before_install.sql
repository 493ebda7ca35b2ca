-- Conversions stamped before the user's first install.
SELECT e.event_id, e.user_id, e.event_type, e.event_at_utc, f.first_install_at_utc,
       CAST(floor((epoch_us(f.first_install_at_utc) - epoch_us(e.event_at_utc)) / 1000000) AS BIGINT) AS seconds_before
FROM attribution_events_clean e JOIN first_touch f ON e.user_id = f.user_id
WHERE e.event_type IN ('trial_start', 'purchase') AND f.first_install_at_utc > e.event_at_utc
