-- Distinct raw event campaign ids, their cleaned form and spend match.
WITH forms AS (
    SELECT campaign_id AS raw_campaign_id, CAST(count(*) AS BIGINT) AS row_count FROM attribution_events GROUP BY campaign_id
), cleaned AS (
    SELECT raw_campaign_id, row_count,
           NULLIF(regexp_replace(regexp_replace(
                regexp_replace(regexp_replace(raw_campaign_id, '^[[:space:]\pZ\x{85}]+', ''), '[[:space:]\pZ\x{85}]+$', ''),
                '^(meta_|tiktok_|google_)', ''), '\.0$', ''), '') AS cleaned_campaign_id
    FROM forms
)
SELECT raw_campaign_id, cleaned_campaign_id, row_count,
       COALESCE(cleaned_campaign_id IN (SELECT campaign_id FROM spend_daily WHERE campaign_id IS NOT NULL), false) AS matches_spend
FROM cleaned
