-- Ratings of the top 500 titles from members with 5 to 10000 of them.
WITH members AS (
    SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS user_id, user_name, user_url, last_online_date, days_watched
    FROM profiles
),
facts AS (
    SELECT m.user_id, e.anime_id, CAST(trunc(e.score) AS INTEGER) AS score
    FROM list_entries e LEFT JOIN members m ON e.user_name = m.user_name
    WHERE e.status = 'completed' AND e.user_name IS NOT NULL AND e.anime_id IS NOT NULL AND e.score IS NOT NULL
),
known AS (SELECT * FROM facts WHERE user_id IS NOT NULL),
pop AS (SELECT anime_id, count(*) AS popularity FROM known GROUP BY anime_id),
top AS (SELECT * FROM pop ORDER BY popularity DESC, anime_id LIMIT 500),
kept AS (SELECT k.*, t.popularity FROM known k JOIN top t USING (anime_id)),
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS num_items FROM kept),
filtered AS (SELECT anime_id, user_id, score, popularity, num_items FROM counted WHERE num_items BETWEEN 5 AND 10000)
SELECT * FROM filtered
