-- Platform-days over the 0.5% tolerance.
SELECT * FROM spend_reconciliation WHERE diff_pct > 0.005
