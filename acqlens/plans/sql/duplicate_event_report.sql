-- Size of event duplication.
WITH per_id AS (
    SELECT event_id, count(*) AS n, count(DISTINCT received_at_utc) AS versions FROM attribution_events GROUP BY event_id
)
SELECT CAST((SELECT sum(n) FROM per_id) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM per_id WHERE event_id IS NOT NULL) AS BIGINT) AS distinct_event_ids,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM attribution_events)) AS BIGINT) AS distinct_rows,
       CAST((SELECT sum(n) FROM per_id) - (SELECT count(*) FROM (SELECT DISTINCT * FROM attribution_events)) AS BIGINT) AS exact_copy_rows,
       CAST((SELECT sum(n) FROM per_id) - (SELECT count(*) FROM attribution_events_clean) AS BIGINT) AS superseded_rows,
       CAST((SELECT count(*) FROM per_id WHERE versions >= 2) AS BIGINT) AS ids_with_versions
