-- Share of mature install cohorts purchasing 0 to N days after install, N = 1, 7, 30.
WITH as_of AS (SELECT max(CAST(event_at_local AS DATE)) AS d FROM attribution_events_clean),
offsets AS (
    SELECT f.user_id, min(date_diff('day', CAST(f.first_install_at_local AS DATE), CAST(e.event_at_local AS DATE))) AS offset_days
    FROM first_touch f JOIN attribution_events_clean e ON e.user_id = f.user_id
    WHERE e.event_type = 'purchase' AND CAST(e.event_at_local AS DATE) >= CAST(f.first_install_at_local AS DATE)
    GROUP BY f.user_id
), cohort AS (
    SELECT f.first_touch_campaign_id AS campaign_id, w.n, o.offset_days
    FROM first_touch f CROSS JOIN (SELECT unnest([1, 7, 30]) AS n) w CROSS JOIN as_of a
    LEFT JOIN offsets o ON o.user_id = f.user_id
    WHERE CAST(f.first_install_at_local AS DATE) + w.n <= a.d
)
SELECT campaign_id, CAST(n AS INTEGER) AS window_days, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE offset_days <= n) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE offset_days <= n) AS DOUBLE) / count(*) AS purchase_rate
FROM cohort GROUP BY campaign_id, n
