WITH stays AS (SELECT * FROM @current_stays WHERE patient_nbr IS NOT NULL AND admitted_at <= discharged_at),
admissions AS (SELECT patient_nbr, admitted_at, min(encounter_id) AS encounter_id FROM stays GROUP BY ALL)
SELECT s.encounter_id, s.patient_nbr AS patient_id, a.encounter_id AS next_encounter_id,
    (epoch_us(a.admitted_at) - epoch_us(s.discharged_at)) // 3600000000 AS hours_to_next,
    if(a.admitted_at <= s.discharged_at + INTERVAL 720 HOURS, 1, 0) AS returned_30d_flag,
    if(s.readmitted = '<30', 1, 0) AS reported_30d_flag
FROM stays s ASOF LEFT JOIN admissions a ON s.patient_nbr = a.patient_nbr AND s.discharged_at < a.admitted_at
