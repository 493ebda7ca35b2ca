-- Lookup platforms outside the accepted three.
SELECT platform, CAST(count(*) AS BIGINT) AS row_count FROM account_channel_map
WHERE platform IS NOT NULL AND platform NOT IN ('meta', 'tiktok', 'google') GROUP BY platform
