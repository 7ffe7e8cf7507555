-- One current, scored rating per member and title.
WITH members AS (
    SELECT user_name, min(user_id) AS user_id
    FROM (SELECT user_name, row_number() OVER () - 1 AS user_id FROM profiles) GROUP BY user_name
),
latest AS (
    SELECT *
    FROM (SELECT *, row_number() OVER () AS place FROM list_entries)
    WHERE user_name IS NOT NULL AND anime_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, anime_id ORDER BY updated_at DESC NULLS LAST, place DESC) = 1
)
SELECT CAST(user_id AS INTEGER) AS user_id, anime_id, CAST(trunc(score) AS INTEGER) AS score, updated_at
FROM latest JOIN members USING (user_name) SEMI JOIN titles USING (anime_id)
WHERE lower(trim(status, ' ')) = 'completed' AND trunc(score) BETWEEN 1 AND 10
