SELECT icd9_code, diagnosis_category, count(*) AS total_encounters, sum(is_primary)::BIGINT AS primary_encounters,
    sum(readmitted)::BIGINT AS total_readmissions_30d,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct
FROM @encounter_codes
GROUP BY icd9_code, diagnosis_category
