SELECT sent_at::DATE AS sent_day, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (change_type = 'delete') AS deletes,
    count(DISTINCT message_id) FILTER (encounter_id IS NULL) AS missing_encounter_id,
    count(DISTINCT message_id) FILTER (change_type <> 'delete' AND patient_nbr IS NULL) AS missing_patient,
    count(DISTINCT message_id) FILTER (change_type <> 'delete' AND coalesce(readmitted, '') NOT IN ('<30', '>30', 'NO'))
        AS bad_outcome,
    count(DISTINCT message_id) FILTER (change_type <> 'delete' AND sent_at > discharged_at + INTERVAL 720 HOURS)
        AS late_reports
FROM encounter_feed
GROUP BY sent_day
