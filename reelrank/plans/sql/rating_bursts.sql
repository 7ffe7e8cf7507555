-- Runs of four or more rating times that follow each other within a quarter of the title's mean gap.
WITH rated AS (
    SELECT anime_id, user_name, epoch_us(updated_at) AS moment, nullif(trunc(score), 0) AS score FROM list_entries
    WHERE status = 'completed' AND user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL AND updated_at IS NOT NULL
),
times AS (
    SELECT anime_id, moment, moment - lag(moment) OVER (PARTITION BY anime_id ORDER BY moment) AS gap,
           max(moment) OVER (PARTITION BY anime_id) - min(moment) OVER (PARTITION BY anime_id) AS span, count(*) OVER (PARTITION BY anime_id) - 1 AS gaps
    FROM (SELECT DISTINCT anime_id, moment FROM rated)
),
runs AS (
    SELECT *, sum(CASE WHEN gap * gaps * 4 <= span THEN 0 ELSE 1 END) OVER (PARTITION BY anime_id ORDER BY moment) AS run FROM times
),
bursts AS (SELECT anime_id, min(moment) AS first, max(moment) AS last FROM runs GROUP BY anime_id, run HAVING count(*) >= 4),
usual AS (
    SELECT anime_id, avg(score) AS usual_score FROM rated r
    WHERE NOT EXISTS (FROM bursts b WHERE b.anime_id = r.anime_id AND r.moment BETWEEN first AND last) GROUP BY anime_id
),
plans AS (
    SELECT b.anime_id, first, count(DISTINCT user_name) AS planners
    FROM bursts b JOIN list_entries e ON e.anime_id = b.anime_id AND e.status = 'plan_to_watch' AND epoch_us(updated_at) BETWEEN first AND last
    GROUP BY ALL
)
SELECT b.anime_id, make_timestamptz(b.first) AS burst_start, make_timestamptz(b.last) AS burst_end, count(*) AS ratings,
       count(DISTINCT user_name) AS raters, avg(score) AS mean_score, coalesce(any_value(planners), 0) AS planners, any_value(usual_score) AS usual_score
FROM bursts b JOIN rated r ON r.anime_id = b.anime_id AND r.moment BETWEEN b.first AND b.last
LEFT JOIN plans p ON p.anime_id = b.anime_id AND p.first = b.first LEFT JOIN usual u ON u.anime_id = b.anime_id
GROUP BY b.anime_id, b.first, b.last
