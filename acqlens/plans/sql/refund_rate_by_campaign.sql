-- Whole-period refund rate per first-touch campaign.
WITH s AS (
    SELECT campaign_id, CAST(sum(gross_revenue) AS DECIMAL(22,9)) AS gross_revenue,
           CAST(sum(refund_amount) AS DECIMAL(22,9)) AS refund_amount, CAST(sum(net_revenue) AS DECIMAL(22,9)) AS net_revenue
    FROM revenue_daily GROUP BY campaign_id
), scaled AS (
    SELECT *, CAST(refund_amount * 1000000000 AS HUGEINT) AS a, CAST(gross_revenue * 1000000000 AS HUGEINT) AS b FROM s
)
SELECT campaign_id, gross_revenue, refund_amount, net_revenue,
       CASE WHEN b = 0 THEN NULL ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) * 1000000000 + abs(b)) // (2 * abs(b))) AS DECIMAL(29,0))
            * CAST(0.000000001 AS DECIMAL(9,9)) END AS refund_rate
FROM scaled
