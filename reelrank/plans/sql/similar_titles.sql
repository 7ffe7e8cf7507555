-- The ten titles most alike to each popular one, by cosine of the members' deviations.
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
scores AS (SELECT user_id, anime_id, avg(score) AS score FROM filtered WHERE score <> 0 GROUP BY ALL),
deviations AS (SELECT user_id, anime_id, score - avg(score) OVER (PARTITION BY user_id) AS d FROM scores),
lengths AS (SELECT anime_id, sqrt(sum(d * d)) AS length FROM deviations GROUP BY anime_id HAVING length >= 1e-6),
pairs AS (
    SELECT a.anime_id, b.anime_id AS similar_id, sum(a.d * b.d) AS product, count(*) AS common_members
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id GROUP BY ALL
),
alike AS (
    SELECT p.anime_id, similar_id, round(product / (l.length * s.length), 6) AS similarity, common_members
    FROM pairs p JOIN lengths l USING (anime_id) JOIN lengths s ON s.anime_id = p.similar_id
)
SELECT anime_id, CAST(row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, similarity, common_members
FROM alike QUALIFY rank <= 10
