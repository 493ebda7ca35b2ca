-- Cumulative net revenue per installed user by days since install (0 to 30), over mature cohorts.
WITH as_of AS (SELECT max(CAST(created_at_local AS DATE)) AS d FROM billing_transactions_clean),
days AS (SELECT unnest(range(0, 31)) AS n),
cohort AS (
    SELECT f.user_id, f.first_touch_campaign_id AS campaign_id, CAST(f.first_install_at_local AS DATE) AS install_date, d.n
    FROM first_touch f CROSS JOIN days d CROSS JOIN as_of a
    WHERE CAST(f.first_install_at_local AS DATE) + CAST(d.n AS INTEGER) <= a.d
), rev AS (
    SELECT c.campaign_id, c.n, sum(b.amount_usd) AS net_revenue
    FROM cohort c JOIN billing_transactions_clean b ON b.user_id = c.user_id
    WHERE date_diff('day', c.install_date, CAST(b.created_at_local AS DATE)) BETWEEN 0 AND c.n
    GROUP BY ALL
), users AS (SELECT campaign_id, n, count(*) AS users FROM cohort GROUP BY ALL),
joined AS (
    SELECT u.campaign_id, u.n, u.users, CAST(COALESCE(r.net_revenue, 0) AS DECIMAL(22,9)) AS net_revenue
    FROM users u LEFT JOIN rev r ON r.campaign_id IS NOT DISTINCT FROM u.campaign_id AND r.n = u.n
), scaled AS (
    SELECT *, CAST(net_revenue * 1000000000 AS HUGEINT) AS a, CAST(users AS HUGEINT) * 1000000000 AS b FROM joined
)
SELECT campaign_id, CAST(n AS INTEGER) AS days_since_install, CAST(users AS BIGINT) AS users, net_revenue,
       CAST(sign(a) * ((2 * abs(a) * 1000000000 + b) // (2 * b)) AS DECIMAL(29,0)) * CAST(0.000000001 AS DECIMAL(9,9)) AS net_revenue_per_user
FROM scaled
