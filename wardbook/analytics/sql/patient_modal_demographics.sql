WITH fact AS (SELECT * FROM @fct_encounter WHERE patient_id IS NOT NULL),
modes AS (
    SELECT patient_id, attribute, value
    FROM fact UNPIVOT (value FOR attribute IN (race, gender, age_bracket))
    GROUP BY patient_id, attribute, value
    QUALIFY row_number()
        OVER (PARTITION BY patient_id, attribute ORDER BY count(*) DESC, max(encounter_id) DESC, value) = 1
)
SELECT patient_id, min(encounter_id) AS first_encounter_id, max(encounter_id) AS last_encounter_id,
    max(value) FILTER (attribute = 'race') AS modal_race, max(value) FILTER (attribute = 'gender') AS modal_gender,
    max(value) FILTER (attribute = 'age_bracket') AS modal_age_bracket,
    count(DISTINCT race)::INT AS distinct_races, count(DISTINCT gender)::INT AS distinct_genders,
    (distinct_races > 1 OR distinct_genders > 1)::INT AS conflict_flag
FROM fact LEFT JOIN modes USING (patient_id)
GROUP BY patient_id
