WITH pairs AS (
    SELECT primary_diagnosis_category AS from_category, lead(primary_diagnosis_category) OVER stays AS to_category,
        readmitted_30d_flag, primary_diagnosis_icd9 = lead(primary_diagnosis_icd9) OVER stays AS same_code
    FROM @fct_encounter(settled_rows)
    WINDOW stays AS (PARTITION BY patient_id ORDER BY encounter_id)
)
SELECT from_category, to_category, count(*) AS stay_pairs, sum(readmitted_30d_flag)::BIGINT AS pairs_within_30d,
    count(*) FILTER (same_code) AS same_code_pairs,
    (round(10000 * count(*) / nullif(sum(count(*)) OVER (PARTITION BY from_category), 0)) / 100)::DECIMAL(12, 2)
        AS transition_pct
FROM pairs
WHERE to_category IS NOT NULL
GROUP BY from_category, to_category
