WITH grid AS (
    SELECT category_name AS diagnosis_category, replace(unnest([
        'metformin', 'repaglinide', 'nateglinide', 'chlorpropamide', 'glimepiride', 'acetohexamide', 'glipizide',
        'glyburide', 'tolbutamide', 'pioglitazone', 'rosiglitazone', 'acarbose', 'miglitol', 'troglitazone',
        'tolazamide',
        'examide', 'citoglipton', 'insulin', 'glyburide_metformin', 'glipizide_metformin',
        'glimepiride_pioglitazone', 'metformin_rosiglitazone', 'metformin_pioglitazone'
    ]), '_', '-') AS medication_name
    FROM @diagnosis_categories
), crossed AS (
    SELECT * FROM (SELECT DISTINCT encounter_id, diagnosis_category FROM @int_icd9_grouped)
    JOIN (SELECT DISTINCT * FROM @stg_medications) USING (encounter_id)
)
SELECT diagnosis_category, medication_name, count(DISTINCT encounter_id) AS category_encounters,
    count(DISTINCT encounter_id) FILTER (on_medication_flag = 1) AS taking_encounters,
    count(DISTINCT encounter_id) FILTER (dose_changed_flag = 1) AS changed_encounters,
    (round(10000 * taking_encounters / nullif(category_encounters, 0)) / 100)::DECIMAL(12, 2) AS taking_pct
FROM grid LEFT JOIN crossed USING (diagnosis_category, medication_name)
GROUP BY diagnosis_category, medication_name
