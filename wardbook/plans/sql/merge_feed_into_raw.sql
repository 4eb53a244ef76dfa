SELECT *, 'kept' AS origin
FROM @diabetic_data r
WHERE NOT EXISTS (SELECT 1 FROM encounter_feed f WHERE f.encounter_id = r.encounter_id)
UNION ALL
SELECT * EXCLUDE (message_id, sent_at, change_type, hospital_id, admitted_at, discharged_at),
    if(EXISTS (SELECT 1 FROM @diabetic_data r WHERE r.encounter_id = s.encounter_id), 'updated', 'inserted')
FROM @current_stays s
