-- The latest version of each (member name, title) entry; a later arrival wins ties.
WITH e AS (SELECT *, row_number() OVER () AS arrival FROM list_entries),
r AS (
    SELECT *, row_number() OVER (PARTITION BY user_name, anime_id ORDER BY updated_at DESC NULLS LAST, arrival DESC) AS pick,
           count(*) OVER (PARTITION BY user_name, anime_id) AS versions
    FROM e WHERE user_name IS NOT NULL AND anime_id IS NOT NULL
)
SELECT user_name, anime_id, score, status, episodes_seen, updated_at, notes, versions FROM r WHERE pick = 1
