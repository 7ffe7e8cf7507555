-- Catalog titles whose second export disagrees on title, media type or episodes.
WITH l AS (SELECT DISTINCT anime_id, title, media_type, episodes FROM title_listing)
SELECT t.anime_id, t.title AS catalog_title, l.title AS listing_title, t.media_type AS catalog_media_type,
       l.media_type AS listing_media_type, t.episodes AS catalog_episodes, l.episodes AS listing_episodes
FROM titles t JOIN l ON t.anime_id = l.anime_id
WHERE NOT (t.title IS NOT DISTINCT FROM l.title AND t.media_type IS NOT DISTINCT FROM l.media_type
           AND t.episodes IS NOT DISTINCT FROM l.episodes)
