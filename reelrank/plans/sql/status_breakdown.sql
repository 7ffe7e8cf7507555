-- Raw entries per exact status text.
SELECT status, count(*) AS rows, coalesce(status = 'completed', false) AS loaded FROM list_entries GROUP BY status
