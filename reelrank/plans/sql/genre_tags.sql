-- One row per listing line and genre tag.
SELECT anime_id, CAST(pos AS INTEGER) AS pos, tag FROM (
    SELECT anime_id, unnest(string_split(coalesce(genre, 'NONE'), ', ')) AS tag,
           unnest(range(1, len(string_split(coalesce(genre, 'NONE'), ', ')) + 1)) AS pos
    FROM title_listing
)
