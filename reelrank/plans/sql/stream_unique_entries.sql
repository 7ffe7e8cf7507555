-- Entries that arrive in one delivery: all with a time, each once.
SELECT DISTINCT * FROM list_entries WHERE updated_at IS NOT NULL
