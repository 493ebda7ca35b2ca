-- The daily report labelled with each campaign's label version on that date.
WITH versions AS (SELECT * FROM campaign_mapping_scd2),
ends AS (
    SELECT campaign_id, min(valid_from) AS first_from FROM versions GROUP BY campaign_id
),
labelled AS (
    SELECT m.*, v.channel AS v_channel, v.platform AS v_platform, v.campaign_name AS v_name
    FROM marketing_performance_daily m
    LEFT JOIN ends e ON e.campaign_id = m.campaign_id
    LEFT JOIN versions v ON v.campaign_id = m.campaign_id
         AND ((m.date >= v.valid_from AND (v.valid_to IS NULL OR m.date <= v.valid_to))
              OR (m.date < e.first_from AND v.valid_from = e.first_from))
)
SELECT date,
       CASE WHEN campaign_id IS NULL AND channel = 'Organic' THEN 'Organic' ELSE v_channel END AS channel,
       CASE WHEN campaign_id IS NULL AND channel = 'Organic' THEN NULL ELSE v_platform END AS platform,
       campaign_id,
       CASE WHEN campaign_id IS NULL AND channel = 'Organic' THEN NULL ELSE v_name END AS campaign_name,
       spend_usd, installs, trials, purchases, gross_revenue, refund_amount, net_revenue, cac, roas
FROM labelled
ORDER BY date, channel NULLS FIRST, campaign_id NULLS FIRST
