WITH stored AS @stg_encounters, extract AS @stg_encounters(extract_rows),
differing AS (
    (SELECT * FROM stored EXCEPT SELECT * FROM extract) UNION (SELECT * FROM extract EXCEPT SELECT * FROM stored)
), counts AS (
    SELECT encounter_id, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM (SELECT encounter_id, false AS is_new FROM stored UNION ALL SELECT encounter_id, true FROM extract)
    GROUP BY encounter_id
)
SELECT encounter_id,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'dropped'
        WHEN encounter_id IN (SELECT encounter_id FROM differing) THEN 'changed' ELSE 'unchanged' END AS status,
    old_rows, new_rows
FROM counts
