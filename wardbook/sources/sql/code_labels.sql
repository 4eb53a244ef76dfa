-- The first description of each code in each section.
SELECT section, code, description
FROM @code_list_entries
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY section, code ORDER BY line_no) = 1
