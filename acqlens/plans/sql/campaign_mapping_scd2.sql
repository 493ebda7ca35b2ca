-- Validity intervals of campaign labels.
WITH daily AS (
    SELECT campaign_id, spend_date,
           arg_max(channel, (channel IS NOT NULL, channel, platform IS NOT NULL, platform, campaign_name IS NOT NULL, campaign_name)) AS channel,
           arg_max(platform, (channel IS NOT NULL, channel, platform IS NOT NULL, platform, campaign_name IS NOT NULL, campaign_name)) AS platform,
           arg_max(campaign_name, (channel IS NOT NULL, channel, platform IS NOT NULL, platform, campaign_name IS NOT NULL, campaign_name)) AS campaign_name
    FROM spend_daily WHERE campaign_id IS NOT NULL GROUP BY campaign_id, spend_date
), flagged AS (
    SELECT *, CASE WHEN lag(channel) OVER w IS NOT DISTINCT FROM channel AND lag(platform) OVER w IS NOT DISTINCT FROM platform
                        AND lag(campaign_name) OVER w IS NOT DISTINCT FROM campaign_name AND lag(spend_date) OVER w IS NOT NULL
                   THEN 0 ELSE 1 END AS new_version
    FROM daily WINDOW w AS (PARTITION BY campaign_id ORDER BY spend_date)
), numbered AS (
    SELECT *, sum(new_version) OVER (PARTITION BY campaign_id ORDER BY spend_date) AS version FROM flagged
), versions AS (
    SELECT campaign_id, version, min(spend_date) AS valid_from, any_value(channel) AS channel,
           any_value(platform) AS platform, any_value(campaign_name) AS campaign_name
    FROM numbered GROUP BY campaign_id, version
)
SELECT campaign_id, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY campaign_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       channel, platform, campaign_name,
       lead(valid_from) OVER (PARTITION BY campaign_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
