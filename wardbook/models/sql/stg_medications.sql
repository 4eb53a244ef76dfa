SELECT encounter_id, medication_name, dose_status,
    if(dose_status = 'No', 0, 1) AS on_medication_flag,
    abs(if(dose_status = 'Up', 1, 0) - if(dose_status = 'Down', 1, 0)) AS dose_changed_flag,
    if(dose_status = 'Up', 1, 0) - if(dose_status = 'Down', 1, 0) AS dose_direction
FROM @drug_statuses
