-- The eleven data tests with their failure counts.
WITH t AS (
    SELECT 'account_map_account_id_not_null' AS test, (SELECT count(*) FROM account_channel_map WHERE account_id IS NULL) AS failures
    UNION ALL SELECT 'account_map_channel_not_null', (SELECT count(*) FROM account_channel_map WHERE channel IS NULL)
    UNION ALL SELECT 'account_map_platform_not_null', (SELECT count(*) FROM account_channel_map WHERE platform IS NULL)
    UNION ALL SELECT 'account_map_account_id_unique', (SELECT count(*) FROM account_map_duplicate_accounts)
    UNION ALL SELECT 'account_map_platform_accepted', (SELECT count(*) FROM account_map_unknown_platforms)
    UNION ALL SELECT 'first_touch_user_id_not_null', (SELECT count(*) FROM first_touch WHERE user_id IS NULL)
    UNION ALL SELECT 'first_touch_user_id_unique',
        (SELECT count(*) FROM (SELECT user_id FROM first_touch WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'spend_daily_channel_not_null', (SELECT count(*) FROM unmapped_spend_rows)
    UNION ALL SELECT 'events_user_has_install', (SELECT count(*) FROM event_users_without_install)
    UNION ALL SELECT 'billing_user_has_install', (SELECT count(*) FROM billing_users_without_install)
    UNION ALL SELECT 'spend_reconciles_within_0_5pct', (SELECT count(*) FROM reconciliation_gate)
)
SELECT test, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
