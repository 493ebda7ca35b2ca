-- Reconciliation per platform after each load day of the five spend-side feeds, rebuilding every snapshot.
WITH snaps AS (
    SELECT DISTINCT load_date AS snap FROM (
        SELECT load_date FROM meta_spend_export UNION ALL SELECT load_date FROM tiktok_spend_hourly
        UNION ALL SELECT load_date FROM google_ads_spend UNION ALL SELECT load_date FROM forex_rates
        UNION ALL SELECT load_date FROM platform_daily_totals) WHERE load_date IS NOT NULL
), h_meta AS (
    SELECT s.snap, m.date AS spend_date, m.account_id, CAST(struct_extract(m.metrics, 'spend_usd') AS DECIMAL(22,9)) AS spend_usd
    FROM snaps s JOIN meta_spend_export m ON m.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, m.date, struct_extract(m.campaign, 'id')
        ORDER BY m.export_ts DESC, m.load_epoch DESC, m.data_source DESC, m.account_id DESC NULLS LAST,
                 struct_extract(m.campaign, 'name') DESC NULLS LAST, struct_extract(m.metrics, 'spend_usd') DESC NULLS LAST) = 1
), h_google AS (
    SELECT s.snap, g.date AS spend_date, g.customer_id AS account_id,
           CAST(CAST(g.cost_micros AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,9)) AS spend_usd
    FROM snaps s JOIN google_ads_spend g ON g.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, g.date, g.campaign_id ORDER BY g.load_epoch DESC, g.data_source DESC,
        g.customer_id DESC NULLS LAST, g.campaign_name DESC NULLS LAST, g.cost_micros DESC NULLS LAST) = 1
), h_hourly AS (
    SELECT s.snap, t.stat_hour_utc, t.account_id, t.campaign_id, t.currency, CAST(t.spend AS DECIMAL(22,9)) AS spend_native
    FROM snaps s JOIN tiktok_spend_hourly t ON t.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, t.stat_hour_utc, t.campaign_id ORDER BY t.load_epoch DESC, t.data_source DESC,
        t.account_id DESC NULLS LAST, t.campaign_name DESC NULLS LAST, t.currency DESC NULLS LAST, t.spend DESC NULLS LAST) = 1
), h_daily AS (
    SELECT snap, CAST(timezone('America/New_York', stat_hour_utc) AS DATE) AS spend_date, account_id, campaign_id, currency,
           CAST(sum(spend_native) AS DECIMAL(22,9)) AS spend_native
    FROM h_hourly GROUP BY ALL
), h_rates AS (
    SELECT s.snap, f.date AS rate_date, f.currency, CAST(f.usd_rate AS DECIMAL(15,9)) AS usd_rate
    FROM snaps s JOIN forex_rates f ON f.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, f.date, f.currency ORDER BY f.load_epoch DESC, f.data_source DESC,
        f.usd_rate DESC NULLS LAST) = 1
), h_tiktok AS (
    SELECT d.snap, d.spend_date, d.account_id,
           CAST(CASE WHEN d.currency = 'USD' THEN d.spend_native ELSE round(d.spend_native * r.usd_rate, 9) END AS DECIMAL(22,9)) AS spend_usd
    FROM h_daily d LEFT JOIN h_rates r ON r.snap = d.snap AND r.currency = d.currency AND r.rate_date = d.spend_date
), h_spend AS (
    SELECT s.snap, s.spend_date, a.platform, s.spend_usd
    FROM (SELECT * FROM h_meta UNION ALL SELECT * FROM h_google UNION ALL SELECT * FROM h_tiktok) s
    LEFT JOIN account_channel_map a ON s.account_id = a.account_id
), h_ours AS (
    SELECT snap, spend_date, platform, CAST(sum(spend_usd) AS DECIMAL(22,9)) AS spend_ours FROM h_spend GROUP BY ALL
), h_truth AS (
    SELECT s.snap, p.date AS spend_date, p.platform, CAST(p.spend_usd AS DECIMAL(22,9)) AS spend_truth
    FROM snaps s JOIN platform_daily_totals p ON p.load_date <= s.snap
    QUALIFY row_number() OVER (PARTITION BY s.snap, p.date, p.platform ORDER BY p.load_epoch DESC, p.data_source DESC,
        p.spend_usd DESC NULLS LAST) = 1
), h_recon AS (
    SELECT COALESCE(o.snap, t.snap) AS snap, COALESCE(o.platform, t.platform) AS platform,
           CAST(COALESCE(o.spend_ours, 0) AS DECIMAL(22,9)) AS ours, CAST(COALESCE(t.spend_truth, 0) AS DECIMAL(22,9)) AS truth
    FROM h_ours o FULL JOIN h_truth t ON o.snap = t.snap AND o.spend_date = t.spend_date AND o.platform = t.platform
), h_scaled AS (
    SELECT snap, platform, CAST(ours - truth AS DECIMAL(22,9)) AS diff,
           CAST(abs(ours - truth) * 1000000000 AS HUGEINT) AS a, CAST(truth * 1000000000 AS HUGEINT) AS b
    FROM h_recon
), h_pct AS (
    SELECT snap, platform, diff,
           CASE WHEN b = 0 THEN NULL ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) * 1000000000 + abs(b)) // (2 * abs(b))) AS DECIMAL(29,0))
                * CAST(0.000000001 AS DECIMAL(9,9)) END AS diff_pct
    FROM h_scaled
)
SELECT snap AS as_of_load_date, platform, CAST(count(*) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE diff_pct > 0.005) AS BIGINT) AS days_over_tolerance,
       CAST(count(*) FILTER (WHERE diff_pct IS NULL) AS BIGINT) AS days_unchecked,
       CAST(sum(diff) AS DECIMAL(22,9)) AS diff
FROM h_pct GROUP BY snap, platform
