-- Entries of the member named NA.
SELECT * FROM list_entries WHERE user_name = 'NA'
