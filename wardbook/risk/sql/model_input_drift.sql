WITH stays AS (
    SELECT *, false AS is_recent FROM @fct_encounter
    UNION ALL
    SELECT *, true FROM @fct_encounter(current_stays)
), banded AS (
    SELECT is_recent,
        CASE WHEN num_inpatient_prior_year > 6 THEN '7+' WHEN num_inpatient_prior_year > 4 THEN '5-6'
            WHEN num_inpatient_prior_year > 0 THEN num_inpatient_prior_year::VARCHAR
            ELSE '0' END AS num_inpatient_prior_year,
        CASE WHEN num_emergency_prior_year > 1 THEN '2+' WHEN num_emergency_prior_year = 1 THEN '1'
            ELSE '0' END AS num_emergency_prior_year,
        CASE WHEN length_of_stay_days > 7 THEN '8+' WHEN length_of_stay_days > 3 THEN '4-7'
            ELSE '0-3' END AS length_of_stay_days,
        CASE WHEN num_diagnoses > 7 THEN '8+' WHEN num_diagnoses > 4 THEN '5-7' ELSE '0-4' END AS num_diagnoses,
        a1c_tested_flag::VARCHAR AS a1c_tested_flag, medication_changed_flag::VARCHAR AS medication_changed_flag,
        age_group, primary_diagnosis_category,
        CASE WHEN discharge_disposition_id = 1 THEN 'home'
            WHEN discharge_disposition_id IN (11, 13, 14, 19, 20, 21) THEN 'final'
            ELSE 'other' END AS discharge_disposition_id
    FROM stays
), counts AS (
    SELECT input, count(*) FILTER (NOT is_recent) AS history, count(*) FILTER (is_recent) AS recent
    FROM (UNPIVOT banded ON COLUMNS(* EXCLUDE (is_recent)) INTO NAME input VALUE band)
    GROUP BY input, band
), shares AS (
    SELECT *, (2 * history + 1) / sum(2 * history + 1) OVER (PARTITION BY input) AS p,
        (2 * recent + 1) / sum(2 * recent + 1) OVER (PARTITION BY input) AS q
    FROM counts
)
SELECT input, sum(history)::BIGINT AS history_encounters, sum(recent)::BIGINT AS recent_encounters,
    if(history_encounters > 0 AND recent_encounters > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index,
    CASE WHEN stability_index >= 0.25 THEN 'shifted' WHEN stability_index >= 0.1 THEN 'watch'
        WHEN stability_index IS NOT NULL THEN 'stable' END AS verdict
FROM shares
GROUP BY input
