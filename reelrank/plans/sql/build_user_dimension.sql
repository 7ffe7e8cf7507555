-- Member table: 0-based position of each profile row in file order.
SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS user_id, user_name, user_url FROM profiles
