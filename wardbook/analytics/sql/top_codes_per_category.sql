WITH codes AS (
    SELECT primary_diagnosis_category, primary_diagnosis_icd9, count(*) AS total_encounters,
        sum(readmitted_30d_flag)::BIGINT AS total_readmissions_30d
    FROM @fct_encounter
    WHERE primary_diagnosis_icd9 IS NOT NULL
    GROUP BY ALL
)
SELECT primary_diagnosis_category,
    (row_number() OVER (category ORDER BY total_readmissions_30d DESC, total_encounters DESC,
        primary_diagnosis_icd9))::INT
        AS code_rank,
    primary_diagnosis_icd9, total_encounters, total_readmissions_30d,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (round(10000 * total_readmissions_30d
        / nullif(sum(total_readmissions_30d) OVER category, 0)) / 100)::DECIMAL(12, 2) AS share_of_category_pct
FROM codes
WINDOW category AS (PARTITION BY primary_diagnosis_category)
QUALIFY code_rank <= 10
