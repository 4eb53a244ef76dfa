WITH runs AS (
    SELECT patient_id, race, gender, age_bracket, weight_bracket, encounter_id,
        row_number() OVER (PARTITION BY patient_id ORDER BY encounter_id)
            - row_number() OVER (PARTITION BY patient_id, race, gender, age_bracket,
                weight_bracket ORDER BY encounter_id) AS run
    FROM @fct_encounter(settled_rows)
), versions AS (
    SELECT patient_id, race, gender, age_bracket, weight_bracket, run, min(encounter_id) AS from_encounter_id,
        count(*) AS total_stays
    FROM runs
    GROUP BY ALL
)
SELECT patient_id, (row_number() OVER history)::INT AS version_no, race, gender, age_bracket, weight_bracket,
    from_encounter_id, lead(from_encounter_id) OVER history AS to_encounter_id, to_encounter_id IS NULL AS is_current,
    total_stays
FROM versions
WINDOW history AS (PARTITION BY patient_id ORDER BY from_encounter_id)
