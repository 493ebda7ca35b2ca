-- TikTok spend per UTC hour against the platform's own hourly total.
WITH ours AS (
    SELECT stat_hour_utc, sum(CASE WHEN h.currency = 'USD' THEN h.spend_native ELSE round(h.spend_native * r.usd_rate, 9) END) AS usd
    FROM tiktok_spend_hourly_latest h
    LEFT JOIN forex_rates_latest r ON r.currency = h.currency AND r.rate_date = timezone('America/New_York', h.stat_hour_utc)::DATE
    GROUP BY ALL
), truth AS (
    SELECT stat_hour_utc, spend_usd AS usd FROM platform_hourly_totals WHERE platform = 'tiktok'
    QUALIFY row_number() OVER (PARTITION BY stat_hour_utc ORDER BY load_epoch DESC NULLS LAST, data_source DESC NULLS LAST, spend_usd DESC NULLS LAST) = 1
), hours AS (
    SELECT coalesce(o.stat_hour_utc, t.stat_hour_utc) AS stat_hour_utc,
           ifnull(o.usd, 0)::DECIMAL(22,9) AS spend_ours, ifnull(t.usd, 0)::DECIMAL(22,9) AS spend_truth
    FROM ours o FULL JOIN truth t ON o.stat_hour_utc = t.stat_hour_utc
), whole AS (
    SELECT *, timezone('America/New_York', stat_hour_utc)::DATE AS spend_date,
           (abs(spend_ours - spend_truth) * 1000000000)::HUGEINT AS d, (spend_truth * 1000000000)::HUGEINT AS t
    FROM hours
), rated AS (
    SELECT stat_hour_utc, spend_date, spend_ours, spend_truth, (spend_ours - spend_truth)::DECIMAL(22,9) AS diff,
           CASE WHEN t <> 0 THEN (sign(t) * ((d * 2000000000 + abs(t)) // (2 * abs(t))))::DECIMAL(29,0) * 0.000000001::DECIMAL(9,9) END AS diff_pct
    FROM whole
)
SELECT *, ifnull(diff_pct > 0.005, false) AS over_tolerance,
       EXISTS (FROM reconciliation_gate g WHERE g.platform = 'tiktok' AND g.spend_date = rated.spend_date) AS day_fails
FROM rated
