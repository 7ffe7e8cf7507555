-- Count, mean, sample std, min, exact quartiles and max of member id and days watched.
WITH members AS (
    SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS user_id, user_name, user_url, last_online_date, days_watched
    FROM profiles
),
s AS (
    SELECT count(user_id) AS c1, avg(user_id) AS m1, stddev_samp(user_id) AS s1, min(user_id) AS mn1,
           quantile_cont(user_id, 0.25) AS a1, quantile_cont(user_id, 0.5) AS b1, quantile_cont(user_id, 0.75) AS d1, max(user_id) AS mx1,
           count(days_watched) AS c2, avg(days_watched) AS m2, stddev_samp(days_watched) AS s2, min(days_watched) AS mn2,
           quantile_cont(days_watched, 0.25) AS a2, quantile_cont(days_watched, 0.5) AS b2, quantile_cont(days_watched, 0.75) AS d2,
           max(days_watched) AS mx2
    FROM members
)
SELECT 'count' AS statistic, CAST(c1 AS DOUBLE) AS user_id, CAST(c2 AS DOUBLE) AS days_watched FROM s
UNION ALL SELECT 'mean', CAST(m1 AS DOUBLE), CAST(m2 AS DOUBLE) FROM s
UNION ALL SELECT 'std', CAST(s1 AS DOUBLE), CAST(s2 AS DOUBLE) FROM s
UNION ALL SELECT 'min', CAST(mn1 AS DOUBLE), CAST(mn2 AS DOUBLE) FROM s
UNION ALL SELECT '25%', CAST(a1 AS DOUBLE), CAST(a2 AS DOUBLE) FROM s
UNION ALL SELECT '50%', CAST(b1 AS DOUBLE), CAST(b2 AS DOUBLE) FROM s
UNION ALL SELECT '75%', CAST(d1 AS DOUBLE), CAST(d2 AS DOUBLE) FROM s
UNION ALL SELECT 'max', CAST(mx1 AS DOUBLE), CAST(mx2 AS DOUBLE) FROM s
