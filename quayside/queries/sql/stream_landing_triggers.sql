-- Runs of matching notices within a folder that have no gap of over 15 minutes.
WITH gaps AS (
    SELECT *, if(len(string_split(key, '/')) > 2, split_part(key, '/', 2), '') AS folder,
        event_time > lag(event_time) OVER (PARTITION BY folder ORDER BY event_time) + INTERVAL 15 MINUTE AS opens
    FROM triggering_objects
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY folder ORDER BY event_time) AS burst FROM gaps)
SELECT folder, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS event_count,
    sum(coalesce(size, 0))::BIGINT AS total_bytes
FROM numbered
GROUP BY folder, burst
