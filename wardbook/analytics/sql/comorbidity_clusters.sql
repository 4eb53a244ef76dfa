WITH RECURSIVE strong AS (
    SELECT code_a, code_b
    FROM @comorbidity_pairs, (SELECT count(DISTINCT encounter_id) AS n FROM @stg_diagnoses)
    WHERE 2000 * shared_encounters >= n AND shared_encounters * n >= 10 * encounters_a * encounters_b
), linked (here, there) AS (
    SELECT code_a, code_b FROM strong UNION ALL SELECT code_b, code_a FROM strong
), reached (icd9_code, there) AS (
    SELECT here, here FROM linked
    UNION
    SELECT icd9_code, linked.there FROM reached JOIN linked ON reached.there = linked.here
)
SELECT icd9_code, min(there) AS cluster_code, count(*) AS cluster_size,
    (SELECT count(*) FROM linked WHERE here = icd9_code) AS links
FROM reached
GROUP BY icd9_code
