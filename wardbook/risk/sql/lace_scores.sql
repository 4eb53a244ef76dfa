WITH comorbidities (name, weight, low, high) AS (
    VALUES ('infarction', 1, 410, 410), ('infarction', 1, 412, 412), ('stroke', 1, 430, 438),
        ('vascular', 1, 440, 441), ('vascular', 1, 443, 443), ('diabetes', 1, 250, 250), ('heart', 2, 428, 428),
        ('lung', 2, 490, 496), ('lung', 2, 500, 505), ('mild liver', 2, 571, 571), ('cancer', 2, 140, 172),
        ('cancer', 2, 174, 195), ('cancer', 2, 200, 208), ('dementia', 3, 290, 290), ('tissue', 3, 710, 710),
        ('tissue', 3, 714, 714), ('tissue', 3, 725, 725), ('severe liver', 4, 572, 572), ('hiv', 4, 42, 44),
        ('metastasis', 6, 196, 199)
), stays AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM @stg_encounters
), found AS (
    SELECT DISTINCT row_no, name, weight
    FROM (SELECT row_no, unnest([diagnosis_1_icd9, diagnosis_2_icd9, diagnosis_3_icd9]) AS icd9_code FROM stays)
    JOIN @diagnosis_codes USING (icd9_code)
    JOIN comorbidities ON icd9_integer BETWEEN low AND high
), burdens AS (
    SELECT row_no, sum(weight)::INT AS burden FROM found GROUP BY row_no
)
SELECT encounter_id, patient_id,
    CASE WHEN length_of_stay_days BETWEEN 1 AND 3 THEN length_of_stay_days
        WHEN length_of_stay_days BETWEEN 4 AND 6 THEN 4 WHEN length_of_stay_days BETWEEN 7 AND 13 THEN 5
        WHEN length_of_stay_days > 13 THEN 7 ELSE 0 END AS length_points,
    if(admission_type_id IN (1, 2, 7), 3, 0) AS acuity_points,
    if(burden > 3, 5, coalesce(burden, 0)) AS comorbidity_points,
    if(num_emergency_prior_year > 0, least(num_emergency_prior_year, 4), 0) AS emergency_points,
    length_points + acuity_points + comorbidity_points + emergency_points AS lace_score,
    CASE WHEN lace_score < 5 THEN 'low' WHEN lace_score < 10 THEN 'moderate' ELSE 'high' END AS risk_band,
    readmitted_30d_flag
FROM stays LEFT JOIN burdens USING (row_no)
