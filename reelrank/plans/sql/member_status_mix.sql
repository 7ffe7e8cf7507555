-- Raw entries per member name and exact status, with the share of the member's entries.
WITH g AS (SELECT user_name, status, count(*) AS rows FROM list_entries GROUP BY user_name, status)
SELECT user_name, status, rows, rows / CAST(sum(rows) OVER (PARTITION BY user_name) AS DOUBLE) AS share FROM g
