-- The five members most recently online by the text of last_online_date.
WITH members AS (
    SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS user_id, user_name, user_url, last_online_date, days_watched
    FROM profiles
)
SELECT CAST(row_number() OVER (ORDER BY last_online_date DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, user_name, last_online_date
FROM members ORDER BY last_online_date DESC NULLS LAST, user_id LIMIT 5
