-- Organic share of each day's installs.
SELECT event_date, CAST(sum(installs) AS BIGINT) AS installs,
       CAST(COALESCE(sum(installs) FILTER (WHERE campaign_id IS NULL), 0) AS BIGINT) AS organic_installs,
       CASE WHEN sum(installs) = 0 THEN NULL
            ELSE CAST(COALESCE(sum(installs) FILTER (WHERE campaign_id IS NULL), 0) AS DOUBLE) / sum(installs) END AS organic_share
FROM events_daily GROUP BY event_date
