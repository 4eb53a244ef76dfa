WITH groups AS (
    SELECT patient_encounter_segment, age_group, count(*) AS total_patients,
        sum(total_encounters)::BIGINT AS total_encounters,
        sum(total_readmissions_30d)::BIGINT AS total_readmissions_30d,
        sum(ever_high_utilizer_flag) AS high_utilizers
    FROM @dim_patient
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (high_utilizers),
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (round(10000 * high_utilizers / nullif(total_patients, 0)) / 100)::DECIMAL(12, 2) AS ever_high_utilizer_pct,
    (round(10000 * total_readmissions_30d / nullif(sum(total_readmissions_30d) OVER (), 0)) / 100)::DECIMAL(12, 2)
        AS share_of_readmissions_pct
FROM groups
