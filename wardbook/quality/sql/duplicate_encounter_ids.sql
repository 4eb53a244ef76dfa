SELECT encounter_id, count(*) AS copies, count(DISTINCT r) AS distinct_versions,
    count(DISTINCT patient_nbr) AS distinct_patients, copies * copies * greatest(1, count(diag_1)) AS joined_rows
FROM @diabetic_data r
WHERE encounter_id IS NOT NULL
GROUP BY encounter_id
HAVING count(*) > 1
