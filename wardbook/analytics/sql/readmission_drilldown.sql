SELECT coalesce(nullif(concat_ws(',',
        if(grouping(primary_diagnosis_category) = 0, 'primary_diagnosis_category', NULL),
        if(grouping(age_group) = 0, 'age_group', NULL),
        if(grouping(gender) = 0, 'gender', NULL),
        if(grouping(race) = 0, 'race', NULL)), ''), 'total') AS grouped_by,
    primary_diagnosis_category, age_group, gender, race, count(DISTINCT patient_id) AS total_patients,
    count(*) AS total_encounters,
    sum(readmitted_30d_flag)::BIGINT AS total_readmissions_30d,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (round(100 * sum(length_of_stay_days) / nullif(count(length_of_stay_days), 0)) / 100)::DECIMAL(12, 2)
        AS avg_length_of_stay_days
FROM @fct_encounter
GROUP BY CUBE (primary_diagnosis_category, age_group, gender, race)
HAVING count(*) > 0
