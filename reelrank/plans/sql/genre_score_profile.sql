-- Rating rows and mean score per genre tag and member activity band.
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
tags AS (SELECT DISTINCT anime_id, unnest(string_split(coalesce(genre, 'NONE'), ', ')) AS tag FROM title_listing),
activity AS (SELECT user_id, count(*) AS n FROM facts GROUP BY user_id),
bounds AS (SELECT quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75 FROM activity),
bands AS (
    SELECT user_id, CASE WHEN n <= p25 THEN 1 WHEN n <= p50 THEN 2 WHEN n <= p75 THEN 3 ELSE 4 END AS band
    FROM activity, bounds
)
SELECT tag, band, count(*) AS ratings, count(*) FILTER (score <> 0) AS scored_ratings,
       avg(score) FILTER (score <> 0) AS mean_score
FROM known JOIN bands USING (user_id) JOIN tags USING (anime_id) GROUP BY tag, band
