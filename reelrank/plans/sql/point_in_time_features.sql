-- Every distinct entry with what was known just before it.
WITH rows AS (
    SELECT DISTINCT user_name, anime_id, status, score, updated_at FROM list_entries
    WHERE user_name IS NOT NULL AND anime_id IS NOT NULL AND updated_at IS NOT NULL
),
rated AS (SELECT *, CASE WHEN status = 'completed' AND trunc(score) >= 1 THEN CAST(trunc(score) AS INTEGER) END AS rating FROM rows),
known AS (
    SELECT *,
           max(CASE WHEN rating IS NOT NULL THEN {'at': updated_at, 'id': anime_id, 'rating': rating} END) OVER member AS latest,
           count(rating) OVER member AS member_ratings,
           count(rating) OVER title AS title_ratings,
           avg(rating) OVER title AS title_mean
    FROM rated
    WINDOW member AS (PARTITION BY user_name ORDER BY updated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           title AS (PARTITION BY anime_id ORDER BY updated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT user_name, anime_id, status, score, updated_at, latest.id AS last_anime_id, latest.rating AS last_score,
       member_ratings, title_ratings, title_mean
FROM known
