WITH groups AS (
    SELECT primary_diagnosis_category,
        CASE WHEN a1c_result IS NULL THEN 'not_tested' WHEN a1c_result <> '>8' THEN 'other_result'
            WHEN medication_changed_flag = 1 THEN 'high_changed' ELSE 'high_unchanged' END AS a1c_group,
        count(*) AS total_encounters, sum(readmitted_30d_flag)::BIGINT AS total_readmissions_30d
    FROM @fct_encounter
    GROUP BY ALL
)
SELECT *,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (round(10000 * total_encounters / nullif(sum(total_encounters) OVER category, 0)) / 100)::DECIMAL(12, 2)
        AS share_of_category_pct,
    total_readmissions_30d / total_encounters
        / nullif(max(if(a1c_group = 'not_tested', total_readmissions_30d / total_encounters, NULL)) OVER category, 0)
            AS relative_risk
FROM groups
WINDOW category AS (PARTITION BY primary_diagnosis_category)
