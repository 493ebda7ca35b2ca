-- Share of mature paying starts renewed in each 30-day period, per first-touch campaign.
WITH charges AS (
    SELECT *, CAST(created_at_local AS DATE) AS day FROM billing_transactions_clean WHERE type = 'charge'
), starts AS (
    SELECT c.transaction_id, c.day, f.first_touch_campaign_id AS campaign_id,
           unnest(range(1, (date_diff('day', c.day, (SELECT max(day) FROM charges)) + 1) // 30 + 1)) AS period
    FROM charges c JOIN first_touch f ON f.user_id = c.user_id WHERE c.original_transaction_id IS NULL
), periods AS (
    SELECT s.campaign_id, s.period, s.transaction_id, count(r.transaction_id) AS renewals, coalesce(sum(r.amount_usd), 0) AS revenue
    FROM starts s LEFT JOIN charges r ON r.original_transaction_id = s.transaction_id
         AND date_diff('day', s.day, r.day) BETWEEN 30 * (s.period - 1) AND 30 * s.period - 1
    GROUP BY ALL
), totals AS (
    SELECT campaign_id, period, count(*) AS starts, count(*) FILTER (WHERE renewals > 0) AS renewed, sum(revenue) AS revenue
    FROM periods GROUP BY ALL
)
SELECT campaign_id, CAST(period AS INTEGER) AS period, starts, renewed, CAST(revenue AS DECIMAL(22,9)) AS renewal_revenue,
       ((2000000000 * renewed::HUGEINT + starts) // (2 * starts))::DECIMAL(29,0) * 0.000000001::DECIMAL(9,9) AS renewal_rate
FROM totals
