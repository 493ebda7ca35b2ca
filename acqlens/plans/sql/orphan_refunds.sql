-- Refunds pointing at no clean charge.
SELECT transaction_id, user_id, amount_usd, original_transaction_id, created_at_utc FROM billing_transactions_clean r
WHERE type = 'refund' AND (original_transaction_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM billing_transactions_clean c WHERE c.type = 'charge' AND c.transaction_id = r.original_transaction_id))
