-- Day-0/7/30 ROAS of mature install cohorts per first-touch campaign.
WITH as_of AS (SELECT max(CAST(created_at_local AS DATE)) AS d FROM billing_transactions_clean),
windows AS (SELECT unnest([0, 7, 30]) AS n),
cohort AS (
    SELECT f.user_id, f.first_touch_campaign_id AS campaign_id, CAST(f.first_install_at_local AS DATE) AS install_date, w.n
    FROM first_touch f, windows w, as_of a
    WHERE CAST(f.first_install_at_local AS DATE) + w.n <= a.d
), users AS (SELECT campaign_id, n, count(*) AS users FROM cohort GROUP BY ALL),
rev AS (
    SELECT c.campaign_id, c.n, sum(b.amount_usd) AS net_revenue
    FROM cohort c JOIN billing_transactions_clean b ON b.user_id = c.user_id
    WHERE date_diff('day', c.install_date, CAST(b.created_at_local AS DATE)) BETWEEN 0 AND c.n
    GROUP BY ALL
), spend AS (
    SELECT s.campaign_id, w.n, COALESCE(sum(s.spend_usd), 0) AS spend_usd
    FROM spend_daily s, windows w, as_of a
    WHERE s.campaign_id IS NOT NULL AND s.spend_date + w.n <= a.d GROUP BY ALL
), keys AS (
    SELECT campaign_id, n FROM users UNION SELECT campaign_id, n FROM spend
), joined AS (
    SELECT k.campaign_id, k.n, COALESCE(u.users, 0) AS users, CAST(COALESCE(s.spend_usd, 0) AS DECIMAL(22,9)) AS spend_usd,
           CAST(COALESCE(r.net_revenue, 0) AS DECIMAL(22,9)) AS net_revenue
    FROM keys k
    LEFT JOIN users u ON u.campaign_id IS NOT DISTINCT FROM k.campaign_id AND u.n = k.n
    LEFT JOIN spend s ON s.campaign_id IS NOT DISTINCT FROM k.campaign_id AND s.n = k.n
    LEFT JOIN rev r ON r.campaign_id IS NOT DISTINCT FROM k.campaign_id AND r.n = k.n
), scaled AS (
    SELECT *, CAST(net_revenue * 1000000000 AS HUGEINT) AS a, CAST(spend_usd * 1000000000 AS HUGEINT) AS b FROM joined
)
SELECT campaign_id, CAST(n AS INTEGER) AS window_days, CAST(users AS BIGINT) AS users, spend_usd, net_revenue,
       CASE WHEN b = 0 THEN NULL ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) * 1000000000 + abs(b)) // (2 * abs(b))) AS DECIMAL(29,0))
            * CAST(0.000000001 AS DECIMAL(9,9)) END AS roas
FROM scaled
