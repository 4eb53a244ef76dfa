WITH RECURSIVE codes AS @diagnosis_codes,
stays AS (SELECT *, row_number() OVER () AS stay FROM @diabetic_data WHERE encounter_id IS NOT NULL),
items AS (
    SELECT stay, readmitted, 'drug:' || replace(drug, '_', '-') AS item
    FROM stays UNPIVOT (status FOR drug IN (
        metformin, repaglinide, nateglinide, chlorpropamide, glimepiride, acetohexamide, glipizide,
        glyburide, tolbutamide, pioglitazone, rosiglitazone, acarbose, miglitol, troglitazone,
        tolazamide, examide, citoglipton, insulin, glyburide_metformin, glipizide_metformin,
        glimepiride_pioglitazone, metformin_rosiglitazone, metformin_pioglitazone))
    WHERE status IN ('Steady', 'Up', 'Down')
    UNION
    SELECT stay, readmitted, 'dx:' || diagnosis_category
    FROM (SELECT stay, readmitted, unnest([diag_1, diag_2, diag_3]) AS icd9_code FROM stays)
        JOIN codes USING (icd9_code)
), held (stay, readmitted, pattern, pattern_size, last_item) AS (
    SELECT DISTINCT stay, readmitted, '', 0, '' FROM items
    UNION ALL
    SELECT stay, held.readmitted, ltrim(pattern || '+' || item, '+'), pattern_size + 1, item
    FROM held JOIN items USING (stay)
    WHERE item > last_item
    QUALIFY 200 * count(*) OVER (PARTITION BY pattern, item) >= (SELECT count(*) FROM stays)
)
SELECT pattern, pattern_size, count(*) AS total_encounters,
    count(*) FILTER (readmitted = '<30') AS total_readmissions_30d
FROM held
WHERE pattern_size > 0
GROUP BY ALL
