-- Distinct genre tags; a missing genre is the tag NONE.
SELECT DISTINCT unnest(string_split(coalesce(genre, 'NONE'), ', ')) AS tag FROM title_listing
