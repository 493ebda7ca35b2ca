-- Events received on a later New York day than they happened.
SELECT CAST(event_at_local AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE late > 0) AS BIGINT) AS late_events,
       CAST(COALESCE(max(late) FILTER (WHERE late > 0), 0) AS INTEGER) AS max_days_late
FROM (SELECT event_at_local,
             date_diff('day', CAST(event_at_local AS DATE), CAST(timezone('America/New_York', received_at_utc) AS DATE)) AS late
      FROM attribution_events_clean)
GROUP BY 1
