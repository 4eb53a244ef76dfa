-- The entries that follow the last header of each section of the code-list file.
WITH lines AS (
    SELECT line_no, regexp_replace(line_text, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS text FROM ids_mapping
), headers AS (
    SELECT line_no, replace(text, '_id,description', '') AS section,
        lead(line_no) OVER (ORDER BY line_no) AS next_header
    FROM lines
    WHERE text IN ('admission_type_id,description', 'discharge_disposition_id,description',
        'admission_source_id,description')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY text)
)
SELECT section, l.line_no,
    if(regexp_full_match(split_part(text, ',', 1), ' *[+-]?[0-9]+ *'), try_cast(trim(split_part(text, ',', 1)) AS INT),
        NULL) AS code,
    if(contains(text, ','), text[instr(text, ',') + 1:], NULL) AS description
FROM lines l JOIN headers h ON l.line_no > h.line_no AND (l.line_no < next_header OR next_header IS NULL)
WHERE text <> ''
