-- Ten campaigns per channel by whole-period net revenue.
SELECT channel, CAST(rank AS INTEGER) AS rank, campaign_id, campaign_name, spend_usd, net_revenue, roas
FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY net_revenue DESC, campaign_id ASC) AS rank
    FROM campaign_period_summary WHERE channel IS NOT NULL AND campaign_id IS NOT NULL
) WHERE rank <= 10
