-- Runs of a member's entries in which each comes at most 24 hours after the one before.
WITH timed AS (
    SELECT user_name, updated_at, status,
           coalesce(updated_at - lag(updated_at) OVER member <= INTERVAL 24 HOUR, false) AS goes_on
    FROM list_entries WHERE user_name IS NOT NULL AND updated_at IS NOT NULL
    WINDOW member AS (PARTITION BY user_name ORDER BY updated_at)
),
placed AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_name ORDER BY updated_at) AS session FROM timed)
SELECT user_name, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS entries,
       count(*) FILTER (status = 'completed') AS completed
FROM placed GROUP BY user_name, session
