-- The saved listings whose page is in bounds, with its row numbers and their search patterns.
SELECT *, coalesce(page_no, 1)::BIGINT * coalesce(page_size, 50) AS last_row,
    last_row - coalesce(page_size, 50) + 1 AS first_row,
    '%' || lower(nullif(department_text, '')) || '%' AS department_pattern,
    '%' || lower(nullif(search_text, '')) || '%' AS search_pattern
FROM list_requests
WHERE coalesce(page_no, 1) >= 1 AND coalesce(page_size, 50) BETWEEN 1 AND 100
