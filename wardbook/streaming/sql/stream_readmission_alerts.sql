WITH reports AS @stay_reports
SELECT b.patient_nbr AS patient_id, b.encounter_id, min(b.admitted_at) AS admitted_at
FROM reports a JOIN reports b ON a.patient_nbr = b.patient_nbr AND a.encounter_id <> b.encounter_id
WHERE b.admitted_at > a.discharged_at AND b.admitted_at <= a.discharged_at + INTERVAL 720 HOURS
GROUP BY ALL
