-- Rows per feed and load day against the previous load day.
WITH counts AS (
    SELECT 'meta_spend_export' AS feed, load_date, count(*) AS row_count FROM meta_spend_export GROUP BY load_date
    UNION ALL SELECT 'tiktok_spend_hourly', load_date, count(*) FROM tiktok_spend_hourly GROUP BY load_date
    UNION ALL SELECT 'google_ads_spend', load_date, count(*) FROM google_ads_spend GROUP BY load_date
    UNION ALL SELECT 'attribution_events', load_date, count(*) FROM attribution_events GROUP BY load_date
    UNION ALL SELECT 'billing_transactions', load_date, count(*) FROM billing_transactions GROUP BY load_date
    UNION ALL SELECT 'forex_rates', load_date, count(*) FROM forex_rates GROUP BY load_date
    UNION ALL SELECT 'platform_daily_totals', load_date, count(*) FROM platform_daily_totals GROUP BY load_date
), prev AS (
    SELECT feed, load_date, CAST(row_count AS BIGINT) AS row_count,
           CAST(lag(row_count) OVER (PARTITION BY feed ORDER BY load_date) AS BIGINT) AS previous_rows
    FROM counts
)
SELECT feed, load_date, row_count, previous_rows, row_count - previous_rows AS delta,
       CASE WHEN previous_rows IS NULL THEN NULL
            ELSE CAST(sign(row_count - previous_rows) * ((2 * abs(CAST(row_count - previous_rows AS HUGEINT)) * 1000000000 + previous_rows)
                      // (2 * previous_rows)) AS DECIMAL(29,0)) * CAST(0.000000001 AS DECIMAL(9,9)) END AS change_pct
FROM prev
