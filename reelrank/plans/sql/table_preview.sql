-- The first ten raw entries in file order.
SELECT CAST(row_number() OVER () AS INTEGER) AS pos, * FROM (SELECT * FROM list_entries LIMIT 10)
