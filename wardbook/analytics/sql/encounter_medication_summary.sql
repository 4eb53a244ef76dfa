SELECT encounter_id,
    coalesce(string_agg(DISTINCT medication_name, '+' ORDER BY medication_name) FILTER (on_medication_flag = 1), '')
        AS regimen,
    count(DISTINCT medication_name) FILTER (on_medication_flag = 1)::INT AS drugs_taken,
    count(DISTINCT medication_name) FILTER (dose_direction = 1)::INT AS drugs_raised,
    count(DISTINCT medication_name) FILTER (dose_direction = -1)::INT AS drugs_lowered,
    max(if(medication_name = 'insulin', on_medication_flag, 0)) AS on_insulin_flag
FROM @stg_medications
WHERE encounter_id IS NOT NULL
GROUP BY encounter_id
