-- Spend keys delivered more than once with differing amounts.
WITH v AS (
    SELECT 'meta' AS feed, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC' AS period_start, struct_extract(campaign, 'id') AS campaign_id,
           CAST(struct_extract(metrics, 'spend_usd') AS DECIMAL(22,9)) AS amount,
           row_number() OVER w_old AS r_old, row_number() OVER w_new AS r_new, count(*) OVER w_all AS versions,
           count(DISTINCT CAST(struct_extract(metrics, 'spend_usd') AS DECIMAL(22,9))) OVER w_all AS amounts
    FROM meta_spend_export
    WINDOW w_all AS (PARTITION BY date, struct_extract(campaign, 'id')),
           w_old AS (PARTITION BY date, struct_extract(campaign, 'id') ORDER BY export_ts, load_epoch, data_source, struct_extract(metrics, 'spend_usd')),
           w_new AS (PARTITION BY date, struct_extract(campaign, 'id') ORDER BY export_ts DESC, load_epoch DESC, data_source DESC, struct_extract(metrics, 'spend_usd') DESC)
    UNION ALL
    SELECT 'google', CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC', campaign_id,
           CAST(CAST(cost_micros AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,9)),
           row_number() OVER w_old, row_number() OVER w_new, count(*) OVER w_all, count(DISTINCT cost_micros) OVER w_all
    FROM google_ads_spend
    WINDOW w_all AS (PARTITION BY date, campaign_id),
           w_old AS (PARTITION BY date, campaign_id ORDER BY load_epoch, data_source, cost_micros),
           w_new AS (PARTITION BY date, campaign_id ORDER BY load_epoch DESC, data_source DESC, cost_micros DESC)
    UNION ALL
    SELECT 'tiktok', stat_hour_utc, campaign_id, CAST(spend AS DECIMAL(22,9)),
           row_number() OVER w_old, row_number() OVER w_new, count(*) OVER w_all, count(DISTINCT spend) OVER w_all
    FROM tiktok_spend_hourly
    WINDOW w_all AS (PARTITION BY stat_hour_utc, campaign_id),
           w_old AS (PARTITION BY stat_hour_utc, campaign_id ORDER BY load_epoch, data_source, spend),
           w_new AS (PARTITION BY stat_hour_utc, campaign_id ORDER BY load_epoch DESC, data_source DESC, spend DESC)
)
SELECT feed, period_start, campaign_id, CAST(max(versions) AS BIGINT) AS versions,
       max(amount) FILTER (WHERE r_old = 1) AS first_amount, max(amount) FILTER (WHERE r_new = 1) AS final_amount,
       CAST(max(amount) FILTER (WHERE r_new = 1) - max(amount) FILTER (WHERE r_old = 1) AS DECIMAL(22,9)) AS delta
FROM v WHERE versions >= 2 AND amounts >= 2
GROUP BY feed, period_start, campaign_id
