-- Clean transactions of users without a first touch.
SELECT transaction_id, user_id, type, amount_usd FROM billing_transactions_clean b
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM first_touch f WHERE f.user_id = b.user_id)
