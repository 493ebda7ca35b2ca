-- Lifetime billing per first-touch user.
SELECT f.user_id, f.first_touch_campaign_id, CAST(f.first_install_at_local AS DATE) AS install_date,
       CAST(count(b.transaction_id) FILTER (WHERE b.type = 'charge') AS BIGINT) AS charges,
       CAST(count(b.transaction_id) FILTER (WHERE b.type = 'refund') AS BIGINT) AS refunds,
       CAST(COALESCE(sum(CASE WHEN b.type = 'charge' THEN b.amount_usd ELSE 0 END), 0) AS DECIMAL(22,9)) AS gross_revenue,
       CAST(COALESCE(-sum(CASE WHEN b.type = 'refund' THEN b.amount_usd ELSE 0 END), 0) AS DECIMAL(22,9)) AS refund_amount,
       CAST(COALESCE(sum(b.amount_usd), 0) AS DECIMAL(22,9)) AS net_revenue,
       min(b.created_at_utc) FILTER (WHERE b.type = 'charge') AS first_charge_at
FROM first_touch f LEFT JOIN billing_transactions_clean b ON b.user_id = f.user_id
GROUP BY f.user_id, f.first_touch_campaign_id, f.first_install_at_local
