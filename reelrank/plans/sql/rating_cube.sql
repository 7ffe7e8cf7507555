-- Ratings by media type, genre tag and month, with all subtotals.
WITH rated AS (
    SELECT user_name, anime_id, nullif(trunc(score), 0) AS score, CAST(date_trunc('month', updated_at) AS DATE) AS month
    FROM list_entries WHERE status = 'completed' AND user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL
),
typed AS (SELECT r.*, media_type FROM rated r LEFT JOIN titles USING (anime_id)),
tags AS (SELECT DISTINCT anime_id, unnest(string_split(coalesce(genre, 'NONE'), ', ')) AS tag FROM title_listing)
SELECT grouping(media_type) = 0 AS by_media_type, false AS by_tag, grouping(month) = 0 AS by_month, media_type, NULL AS tag, month,
       count(*) AS ratings, count(DISTINCT user_name) AS raters, avg(score) AS mean_score
FROM typed GROUP BY CUBE (media_type, month) HAVING count(*) > 0
UNION ALL
SELECT grouping(media_type) = 0, true, grouping(month) = 0, media_type, tag, month, count(*), count(DISTINCT user_name), avg(score)
FROM typed JOIN tags USING (anime_id)
GROUP BY GROUPING SETS ((tag), (tag, media_type), (tag, month), (tag, media_type, month))
