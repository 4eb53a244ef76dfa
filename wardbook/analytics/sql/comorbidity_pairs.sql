WITH held AS (SELECT *, count(*) OVER (PARTITION BY icd9_code) AS encounters FROM @encounter_codes)
SELECT a.icd9_code AS code_a, b.icd9_code AS code_b, count(*) AS shared_encounters,
    a.encounters AS encounters_a, b.encounters AS encounters_b,
    count(*) * (SELECT count(DISTINCT encounter_id) FROM held) / (a.encounters * b.encounters) AS lift,
    sum(a.readmitted)::BIGINT AS total_readmissions_30d
FROM held a JOIN held b ON a.encounter_id = b.encounter_id AND a.icd9_code < b.icd9_code
GROUP BY a.icd9_code, b.icd9_code, a.encounters, b.encounters
HAVING count(*) >= 3
