SELECT message_id, medication_name, encounter_id, patient_nbr AS patient_id, sent_at,
    if(dose_status = 'Up', 1, -1) AS dose_direction
FROM @drug_statuses(stay_reports)
WHERE dose_status IN ('Up', 'Down')
