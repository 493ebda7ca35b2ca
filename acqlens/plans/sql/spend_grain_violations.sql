-- Campaign-days with more than one spend row.
SELECT spend_date, campaign_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT platform) AS BIGINT) AS platforms, CAST(sum(spend_usd) AS DECIMAL(22,9)) AS spend_usd
FROM spend_daily WHERE campaign_id IS NOT NULL GROUP BY spend_date, campaign_id HAVING count(*) > 1
