-- Each diagnosis code that occurs, with its type, root and category.
WITH ranges (category, low, high) AS (
    VALUES ('Neoplasms', 140, 239), ('Diabetes', 250, 250), ('Circulatory', 390, 459), ('Respiratory', 460, 519),
        ('Digestive', 520, 579), ('Genitourinary', 580, 629), ('Musculoskeletal', 710, 739), ('Circulatory', 785, 785),
        ('Respiratory', 786, 786), ('Digestive', 787, 787), ('Genitourinary', 788, 788), ('Injury', 800, 999)
), codes AS (
    SELECT icd9_code, if(left(icd9_code, 1) IN ('V', 'E'), left(icd9_code, 1), 'N') AS code_type,
        trim(split_part(icd9_code, '.', 1), ' ') AS head,
        if(regexp_full_match(head, '[0-9]{1,9}'), try_cast(head AS INT), NULL) AS icd9_integer
    FROM (SELECT DISTINCT icd9_code FROM @stg_diagnoses)
)
SELECT icd9_code, code_type, icd9_integer, coalesce(category, 'Other') AS diagnosis_category
FROM codes LEFT JOIN ranges ON icd9_integer BETWEEN low AND high
