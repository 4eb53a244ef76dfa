WITH ranked AS (
    SELECT factor, value, readmitted_30d_flag AS flag,
        rank() OVER (PARTITION BY factor ORDER BY value) + (count(*) OVER (PARTITION BY factor, value) - 1) / 2
            AS midrank
    FROM @fct_encounter
    UNPIVOT (value FOR factor IN (
        age_midpoint, length_of_stay_days, num_lab_procedures, num_procedures, num_medications,
        num_outpatient_prior_year, num_emergency_prior_year, num_inpatient_prior_year, num_diagnoses,
        total_prior_year_encounters))
)
SELECT factor, count(value) AS total_encounters, avg(value) FILTER (flag = 1) AS mean_readmitted,
    avg(value) FILTER (flag = 0) AS mean_other,
    (sum(midrank * flag) - sum(flag) * (sum(flag) + 1) / 2) / nullif(sum(flag) * sum(1 - flag), 0) AS auc,
    if(min(value) < max(value) AND min(flag) < max(flag), corr(value, flag), NULL) AS correlation
FROM (SELECT unnest([
    'age_midpoint', 'length_of_stay_days', 'num_lab_procedures', 'num_procedures', 'num_medications',
    'num_outpatient_prior_year', 'num_emergency_prior_year', 'num_inpatient_prior_year',
    'num_diagnoses', 'total_prior_year_encounters'
]) AS factor) LEFT JOIN ranked USING (factor)
GROUP BY factor
