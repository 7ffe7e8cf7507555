-- Raw entries with the timestamp written as UTC text.
SELECT user_name, anime_id, score, status, episodes_seen,
       strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS updated_at, notes
FROM list_entries
