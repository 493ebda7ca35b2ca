-- Accounts listed in two or more lookup rows.
SELECT account_id, CAST(count(*) AS BIGINT) AS row_count FROM account_channel_map
WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
