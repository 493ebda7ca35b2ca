-- Each campaign's month-to-date spend against its monthly budget.
WITH spend AS (
    SELECT spend_date, campaign_id, spend_usd FROM meta_spend_latest
    UNION ALL SELECT spend_date, campaign_id, spend_usd FROM google_spend_latest
    UNION ALL SELECT spend_date, campaign_id, spend_usd FROM tiktok_spend_usd
), spent AS (
    SELECT campaign_id, date_trunc('month', spend_date)::DATE AS month, sum(spend_usd) AS usd
    FROM spend WHERE campaign_id IS NOT NULL GROUP BY ALL
), budget AS (
    SELECT campaign_id, date_trunc('month', month)::DATE AS month, budget_usd
    FROM campaign_budgets WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, date_trunc('month', month)
        ORDER BY load_epoch DESC NULLS LAST, data_source DESC NULLS LAST, budget_usd DESC NULLS LAST) = 1
), both_sides AS (
    SELECT campaign_id, month, least(last_day(month), (SELECT max(spend_date) FROM spend)) AS through_date,
           ifnull(usd, 0)::DECIMAL(22,9) AS spend_usd, budget_usd,
           (budget_usd * 1000000000)::HUGEINT AS b, day(last_day(month)) AS days
    FROM spent FULL JOIN budget USING (campaign_id, month)
), expected AS (
    SELECT *, (sign(b) * ((abs(b) * greatest(through_date - month + 1, 0) * 2 + days) // (2 * days)))::DECIMAL(22,0)
              * 0.000000001::DECIMAL(9,9) AS e
    FROM both_sides
)
SELECT campaign_id, month, through_date, spend_usd, budget_usd, e::DECIMAL(22,9) AS expected_usd,
       CASE WHEN e IS NULL THEN 'no_budget' WHEN spend_usd > 1.1 * e THEN 'over' WHEN spend_usd < 0.9 * e THEN 'under'
            ELSE 'on_track' END AS status
FROM expected
