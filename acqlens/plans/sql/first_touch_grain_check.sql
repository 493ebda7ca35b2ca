-- NULL and repeated users in first touch.
SELECT 'user_id_not_null' AS check_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM first_touch
UNION ALL
SELECT 'user_id_unique', CAST(count(*) AS BIGINT)
FROM (SELECT user_id FROM first_touch WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
