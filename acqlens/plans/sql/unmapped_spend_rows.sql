-- Spend rows without a channel.
SELECT * FROM spend_daily WHERE channel IS NULL
