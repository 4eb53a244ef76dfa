WITH owners AS (
    SELECT patient_nbr FROM @diabetic_data WHERE encounter_id IN (SELECT encounter_id FROM encounter_feed)
    UNION SELECT patient_nbr FROM @current_stays
)
SELECT *, EXISTS (SELECT 1 FROM owners WHERE patient_nbr IS NOT DISTINCT FROM patient_id) AS touched
FROM @dim_patient(merge_feed_into_raw)
