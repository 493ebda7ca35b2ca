-- Report rows that differ between the build from loads up to 2026-05-10 and the build from every load.
WITH all_loads AS (
    SELECT DISTINCT load_date AS snap FROM (
        SELECT load_date FROM meta_spend_export UNION ALL SELECT load_date FROM tiktok_spend_hourly
        UNION ALL SELECT load_date FROM google_ads_spend UNION ALL SELECT load_date FROM forex_rates
        UNION ALL SELECT load_date FROM platform_daily_totals UNION ALL SELECT load_date FROM attribution_events
        UNION ALL SELECT load_date FROM billing_transactions) WHERE load_date IS NOT NULL
), snaps AS (
    SELECT DATE '2026-05-10' AS snap UNION SELECT max(snap) FROM all_loads
), h_meta AS (
    SELECT s.snap, m.date AS spend_date, m.account_id, struct_extract(m.campaign, 'id') AS campaign_id, struct_extract(m.campaign, 'name') AS campaign_name, CAST(struct_extract(m.metrics, 'spend_usd') AS DECIMAL(22,9)) AS spend_usd
    FROM snaps s JOIN meta_spend_export m ON m.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, m.date, struct_extract(m.campaign, 'id')
        ORDER BY m.export_ts DESC, m.load_epoch DESC, m.data_source DESC, m.account_id DESC NULLS LAST,
                 struct_extract(m.campaign, 'name') DESC NULLS LAST, struct_extract(m.metrics, 'spend_usd') DESC NULLS LAST) = 1
), h_google AS (
    SELECT s.snap, g.date AS spend_date, g.customer_id AS account_id, g.campaign_id, g.campaign_name,
           CAST(CAST(g.cost_micros AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,9)) AS spend_usd
    FROM snaps s JOIN google_ads_spend g ON g.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, g.date, g.campaign_id ORDER BY g.load_epoch DESC, g.data_source DESC,
        g.customer_id DESC NULLS LAST, g.campaign_name DESC NULLS LAST, g.cost_micros DESC NULLS LAST) = 1
), h_hourly AS (
    SELECT s.snap, t.stat_hour_utc, t.account_id, t.campaign_id, t.campaign_name, t.currency, CAST(t.spend AS DECIMAL(22,9)) AS spend_native
    FROM snaps s JOIN tiktok_spend_hourly t ON t.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, t.stat_hour_utc, t.campaign_id ORDER BY t.load_epoch DESC, t.data_source DESC,
        t.account_id DESC NULLS LAST, t.campaign_name DESC NULLS LAST, t.currency DESC NULLS LAST, t.spend DESC NULLS LAST) = 1
), h_daily AS (
    SELECT snap, CAST(timezone('America/New_York', stat_hour_utc) AS DATE) AS spend_date, account_id, campaign_id, currency,
           max(campaign_name) AS campaign_name, CAST(sum(spend_native) AS DECIMAL(22,9)) AS spend_native
    FROM h_hourly GROUP BY ALL
), h_rates AS (
    SELECT s.snap, f.date AS rate_date, f.currency, CAST(f.usd_rate AS DECIMAL(15,9)) AS usd_rate
    FROM snaps s JOIN forex_rates f ON f.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, f.date, f.currency ORDER BY f.load_epoch DESC, f.data_source DESC,
        f.usd_rate DESC NULLS LAST) = 1
), h_tiktok AS (
    SELECT d.snap, d.spend_date, d.account_id, d.campaign_id, d.campaign_name,
           CAST(CASE WHEN d.currency = 'USD' THEN d.spend_native ELSE round(d.spend_native * r.usd_rate, 9) END AS DECIMAL(22,9)) AS spend_usd
    FROM h_daily d LEFT JOIN h_rates r ON r.snap = d.snap AND r.currency = d.currency AND r.rate_date = d.spend_date
), h_spend AS (
    SELECT s.snap, s.spend_date, s.campaign_id, s.campaign_name, a.channel, a.platform, s.spend_usd
    FROM (SELECT snap, spend_date, account_id, campaign_id, campaign_name, spend_usd FROM h_meta UNION ALL SELECT snap, spend_date, account_id, campaign_id, campaign_name, spend_usd FROM h_google UNION ALL SELECT snap, spend_date, account_id, campaign_id, campaign_name, spend_usd FROM h_tiktok) s
    LEFT JOIN account_channel_map a ON s.account_id = a.account_id
), h_events AS (
    SELECT s.snap, e.event_id, e.user_id, e.event_type, e.event_time_utc AS event_at_utc,
           timezone('America/New_York', e.event_time_utc) AS event_at_local, e.platform,
           NULLIF(regexp_replace(regexp_replace(
                regexp_replace(regexp_replace(e.campaign_id, '^[[:space:]\pZ\x{85}]+', ''), '[[:space:]\pZ\x{85}]+$', ''),
                '^(meta_|tiktok_|google_)', ''), '\.0$', ''), '') AS campaign_id
    FROM snaps s JOIN attribution_events e ON e.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, e.event_id ORDER BY e.received_at_utc DESC, e.load_epoch DESC, e.data_source DESC,
        e.user_id DESC NULLS LAST, e.event_type DESC NULLS LAST, e.platform DESC NULLS LAST, e.event_time_utc DESC NULLS LAST,
        e.campaign_id DESC NULLS LAST, e.country DESC NULLS LAST) = 1
), h_ft AS (
    SELECT snap, user_id, campaign_id AS ft_campaign, CAST(event_at_local AS DATE) AS install_date
    FROM h_events WHERE event_type = 'install'
    QUALIFY row_number() OVER (PARTITION BY snap, user_id ORDER BY event_at_utc ASC NULLS FIRST, event_id ASC NULLS FIRST,
        campaign_id ASC NULLS FIRST, platform ASC NULLS FIRST, event_at_local ASC NULLS FIRST) = 1
), h_billing AS (
    SELECT s.snap, b.user_id, b.type, CAST(b.amount_usd AS DECIMAL(22,9)) AS amount_usd,
           CAST(timezone('America/New_York', b.created_at_utc) AS DATE) AS day
    FROM snaps s JOIN billing_transactions b ON b.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, b.transaction_id ORDER BY b.load_epoch DESC, b.data_source DESC,
        b.user_id DESC NULLS LAST, b.type DESC NULLS LAST, b.amount_usd DESC NULLS LAST, b.created_at_utc DESC NULLS LAST,
        b.original_transaction_id DESC NULLS LAST) = 1
), h_facts AS (
    SELECT snap, date, campaign_key, sum(installs) AS installs, sum(trials) AS trials, sum(purchases) AS purchases,
           sum(gross) AS gross_revenue, sum(refund) AS refund_amount, sum(net_revenue) AS net_revenue
    FROM (
        SELECT snap, install_date AS date, COALESCE(ft_campaign, '(organic)') AS campaign_key, 1 AS installs, 0 AS trials,
               0 AS purchases, CAST(0 AS DECIMAL(22,9)) AS gross, CAST(0 AS DECIMAL(22,9)) AS refund, CAST(0 AS DECIMAL(22,9)) AS net_revenue FROM h_ft
        UNION ALL
        SELECT e.snap, CAST(e.event_at_local AS DATE), COALESCE(f.ft_campaign, '(organic)'), 0,
               CASE WHEN e.event_type = 'trial_start' THEN 1 ELSE 0 END, CASE WHEN e.event_type = 'purchase' THEN 1 ELSE 0 END, 0, 0, 0
        FROM h_events e JOIN h_ft f ON f.snap = e.snap AND f.user_id = e.user_id
        WHERE e.event_type IN ('trial_start', 'purchase')
        UNION ALL
        SELECT b.snap, b.day, COALESCE(f.ft_campaign, '(organic)'), 0, 0, 0, CASE WHEN b.type = 'charge' THEN b.amount_usd ELSE 0 END,
               -CASE WHEN b.type = 'refund' THEN b.amount_usd ELSE 0 END, b.amount_usd
        FROM h_billing b JOIN h_ft f ON f.snap = b.snap AND f.user_id = b.user_id
    ) GROUP BY snap, date, campaign_key
), h_map AS (
    SELECT snap, campaign_id, channel, platform, campaign_name FROM h_spend WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snap, campaign_id ORDER BY spend_date DESC, channel DESC NULLS LAST,
        platform DESC NULLS LAST, campaign_name DESC NULLS LAST) = 1
), h_rows AS (
    SELECT COALESCE(s.snap, f.snap) AS snap, COALESCE(s.spend_date, f.date) AS date, COALESCE(s.campaign_id, f.campaign_key) AS campaign_key,
           CAST(COALESCE(s.spend_usd, 0) AS DECIMAL(22,9)) AS spend_usd, CAST(COALESCE(f.installs, 0) AS BIGINT) AS installs,
           CAST(COALESCE(f.trials, 0) AS BIGINT) AS trials, CAST(COALESCE(f.purchases, 0) AS BIGINT) AS purchases,
           CAST(COALESCE(f.gross_revenue, 0) AS DECIMAL(22,9)) AS gross_revenue, CAST(COALESCE(f.refund_amount, 0) AS DECIMAL(22,9)) AS refund_amount,
           CAST(COALESCE(f.net_revenue, 0) AS DECIMAL(22,9)) AS net_revenue
    FROM h_spend s FULL JOIN h_facts f ON s.snap = f.snap AND s.spend_date = f.date AND s.campaign_id = f.campaign_key
), h_scaled AS (
    SELECT *, CAST(spend_usd * 1000000000 AS HUGEINT) AS s9, CAST(net_revenue * 1000000000 AS HUGEINT) AS n9,
           CAST(purchases AS HUGEINT) * 1000000000 AS p9 FROM h_rows
), h_report AS (
    SELECT r.snap, r.date,
           CASE WHEN r.campaign_key = '(organic)' THEN 'Organic' ELSE m.channel END AS channel,
           CASE WHEN r.campaign_key = '(organic)' THEN NULL ELSE m.platform END AS platform,
           NULLIF(r.campaign_key, '(organic)') AS campaign_id,
           CASE WHEN r.campaign_key = '(organic)' THEN NULL ELSE m.campaign_name END AS campaign_name,
           r.spend_usd, r.installs, r.trials, r.purchases, r.gross_revenue, r.refund_amount, r.net_revenue,
           CASE WHEN p9 = 0 THEN NULL ELSE CAST(sign(s9) * ((2 * abs(s9) * 1000000000 + p9) // (2 * p9)) AS DECIMAL(29,0))
                * CAST(0.000000001 AS DECIMAL(9,9)) END AS cac,
           CASE WHEN s9 = 0 THEN NULL ELSE CAST(sign(n9) * sign(s9) * ((2 * abs(n9) * 1000000000 + abs(s9)) // (2 * abs(s9))) AS DECIMAL(29,0))
                * CAST(0.000000001 AS DECIMAL(9,9)) END AS roas
    FROM h_scaled r LEFT JOIN h_map m ON m.snap = r.snap AND m.campaign_id = r.campaign_key
), h_counts AS (
    SELECT date, channel, platform, campaign_id, campaign_name, spend_usd, installs, trials, purchases, gross_revenue,
           refund_amount, net_revenue, cac, roas,
           sum(CASE WHEN snap = DATE '2026-05-10' THEN -1 ELSE 0 END) + sum(CASE WHEN snap = (SELECT max(snap) FROM all_loads) THEN 1 ELSE 0 END) AS net
    FROM h_report GROUP BY ALL
)
SELECT date, channel, platform, campaign_id, campaign_name, spend_usd, installs, trials, purchases, gross_revenue,
       refund_amount, net_revenue, cac, roas, CASE WHEN net > 0 THEN 'after_only' ELSE 'before_only' END AS side
FROM h_counts, LATERAL (SELECT unnest(range(CAST(abs(net) AS BIGINT)))) WHERE net <> 0
