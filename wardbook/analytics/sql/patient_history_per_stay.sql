WITH stays AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_id) AS place
        FROM @fct_encounter(settled_rows)
)
SELECT encounter_id, patient_id, place - 1 AS earlier_stays,
    coalesce(sum(readmitted_30d_flag) OVER earlier, 0)::BIGINT AS earlier_readmissions_30d,
    coalesce(sum(length_of_stay_days) OVER earlier, 0)::BIGINT AS earlier_bed_days,
    last_value(primary_diagnosis_category) OVER earlier AS previous_category,
    last_value(a1c_result IGNORE NULLS) OVER earlier AS last_a1c_result,
    place - 1 - coalesce(max(if(readmitted_30d_flag = 0, place, NULL)) OVER earlier, 0) AS readmission_streak
FROM stays
WINDOW earlier AS (PARTITION BY patient_id ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
