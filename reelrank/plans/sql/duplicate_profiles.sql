-- Names held by more than one profile row.
WITH r AS (
    SELECT user_name, count(*) AS c FROM profiles
    GROUP BY user_name, user_url, last_online_date, gender, location, birth_date, joined_date, days_watched
)
SELECT user_name, CAST(sum(c) AS BIGINT) AS copies, count(*) AS distinct_rows FROM r GROUP BY user_name HAVING sum(c) > 1
