-- Test rows lost because member or title has no train row.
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
filtered AS (SELECT anime_id, user_id, score, popularity, num_items FROM counted WHERE num_items BETWEEN 5 AND 10000),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY user_id ORDER BY anime_id DESC) AS item_rank,
           CAST(trunc(num_items * CAST(0.2 AS DOUBLE)) AS INTEGER) AS n_mask
    FROM filtered
),
split AS (
    SELECT user_id, anime_id, score, CASE WHEN item_rank <= n_mask THEN 'test' ELSE 'train' END AS split FROM ranked
),
tu AS (SELECT DISTINCT user_id FROM split WHERE split = 'train'),
ti AS (SELECT DISTINCT anime_id FROM split WHERE split = 'train'),
t AS (
    SELECT s.*, s.user_id IN (SELECT user_id FROM tu) AS has_u, s.anime_id IN (SELECT anime_id FROM ti) AS has_i
    FROM split s WHERE split = 'test'
)
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE has_u AND has_i) AS scored_rows,
       count(*) FILTER (WHERE NOT (has_u AND has_i)) AS lost_rows,
       count(*) FILTER (WHERE NOT has_u) AS lost_user,
       count(*) FILTER (WHERE NOT has_i) AS lost_item
FROM t
