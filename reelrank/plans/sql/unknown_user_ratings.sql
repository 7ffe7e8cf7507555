-- Completed, complete entries whose name matches no profile, per name.
SELECT e.user_name, count(*) AS rows FROM list_entries e
WHERE e.status = 'completed' AND e.user_name IS NOT NULL AND e.anime_id IS NOT NULL AND e.score IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM profiles p WHERE p.user_name = e.user_name)
GROUP BY e.user_name
