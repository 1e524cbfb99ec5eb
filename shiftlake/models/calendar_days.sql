SELECT DATE '2025-01-01' + CAST(n AS INTEGER) AS day FROM range(730) days(n)
