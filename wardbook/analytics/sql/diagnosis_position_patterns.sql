WITH codes AS @diagnosis_codes
SELECT a.diagnosis_category AS category_1, b.diagnosis_category AS category_2, c.diagnosis_category AS category_3,
    count(*) AS total_encounters,
    sum(readmitted_30d_flag)::BIGINT AS total_readmissions_30d,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (round(10000 * count(*)
        / nullif(sum(count(*)) OVER (PARTITION BY a.diagnosis_category), 0)) / 100)::DECIMAL(12, 2)
            AS share_of_primary_pct
FROM @stg_encounters
LEFT JOIN codes a ON a.icd9_code = diagnosis_1_icd9
LEFT JOIN codes b ON b.icd9_code = diagnosis_2_icd9
LEFT JOIN codes c ON c.icd9_code = diagnosis_3_icd9
GROUP BY 1, 2, 3
