-- Members whose profile address equals the bulk-import account's.
WITH members AS (
    SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS user_id, user_name, user_url, last_online_date, days_watched
    FROM profiles
)
SELECT user_id, user_name, user_url FROM members
WHERE user_url = 'https://watchlog.example.org/profile/listsync_mirror'
