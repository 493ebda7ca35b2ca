-- Paid events reaching spend with and without id cleaning.
WITH kept AS (
    SELECT campaign_id AS raw_id FROM attribution_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at_utc DESC, load_epoch DESC, data_source DESC,
        user_id DESC NULLS LAST, event_type DESC NULLS LAST, platform DESC NULLS LAST, event_time_utc DESC NULLS LAST,
        campaign_id DESC NULLS LAST, country DESC NULLS LAST) = 1
), ids AS (SELECT DISTINCT campaign_id FROM spend_daily WHERE campaign_id IS NOT NULL),
paid AS (
    SELECT raw_id, NULLIF(regexp_replace(regexp_replace(
                regexp_replace(regexp_replace(raw_id, '^[[:space:]\pZ\x{85}]+', ''), '[[:space:]\pZ\x{85}]+$', ''),
                '^(meta_|tiktok_|google_)', ''), '\.0$', ''), '') AS clean_id
    FROM kept
)
SELECT CAST(count(*) AS BIGINT) AS paid_events,
       CAST(count(*) FILTER (WHERE raw_id IN (SELECT campaign_id FROM ids)) AS BIGINT) AS matched_raw,
       CAST(count(*) FILTER (WHERE clean_id IN (SELECT campaign_id FROM ids)) AS BIGINT) AS matched_clean,
       CAST(count(*) - count(*) FILTER (WHERE clean_id IN (SELECT campaign_id FROM ids)) AS BIGINT) AS unmatched_clean
FROM paid WHERE clean_id IS NOT NULL
