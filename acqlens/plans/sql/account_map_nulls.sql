-- Lookup rows with a NULL account, channel or platform.
SELECT account_id, channel, platform FROM account_channel_map
WHERE account_id IS NULL OR channel IS NULL OR platform IS NULL
