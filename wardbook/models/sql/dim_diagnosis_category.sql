SELECT c.*, count(encounter_id) AS total_encounters, sum(readmitted_30d_flag)::BIGINT AS total_readmissions_30d,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (round(100 * sum(length_of_stay_days) / nullif(count(length_of_stay_days), 0)) / 100)::DECIMAL(12, 2)
        AS avg_length_of_stay_days
FROM @diagnosis_categories c LEFT JOIN @fct_encounter ON primary_diagnosis_category = category_name
GROUP BY category_name, icd9_range, clinical_description, display_order
ORDER BY display_order
