-- The distinct raw rows that have a patient and are the only version of their encounter id.
SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT * FROM @diabetic_data)
    QUALIFY count(*) OVER (PARTITION BY encounter_id) = 1
)
WHERE encounter_id IS NOT NULL AND patient_nbr IS NOT NULL
