SELECT count(*) AS row_count, 50 AS column_count, coalesce(sum(50 - list_count(cell)), 0)::BIGINT AS missing_cells
FROM @extract_lines
WHERE NOT skipped AND reason IS NULL
