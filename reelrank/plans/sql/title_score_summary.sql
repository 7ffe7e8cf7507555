-- Per rated title: catalog title, rating rows, distinct raters, scored rows and their mean score.
WITH members AS (
    SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS user_id, user_name, user_url, last_online_date, days_watched
    FROM profiles
),
facts AS (
    SELECT m.user_id, e.anime_id, CAST(trunc(e.score) AS INTEGER) AS score
    FROM list_entries e LEFT JOIN members m ON e.user_name = m.user_name
    WHERE e.status = 'completed' AND e.user_name IS NOT NULL AND e.anime_id IS NOT NULL AND e.score IS NOT NULL
),
known AS (SELECT * FROM facts WHERE user_id IS NOT NULL)
SELECT k.anime_id, t.title, count(*) AS ratings, count(DISTINCT k.user_id) AS raters, 
    count(*) FILTER (k.score > 0) AS scored, avg(CAST(k.score AS DOUBLE)) FILTER (k.score > 0) AS mean_score
FROM known k LEFT JOIN titles t ON k.anime_id = t.anime_id
GROUP BY k.anime_id, t.title
