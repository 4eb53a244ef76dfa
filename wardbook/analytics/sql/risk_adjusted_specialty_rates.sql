WITH cells AS (
    SELECT medical_specialty, count(*) AS n, sum(readmitted_30d_flag) AS k,
        sum(n) OVER (PARTITION BY primary_diagnosis_category, age_group, high_utilizer_flag) / sum(n) OVER () AS weight
    FROM @fct_encounter
    GROUP BY medical_specialty, primary_diagnosis_category, age_group, high_utilizer_flag
)
SELECT medical_specialty, sum(n)::BIGINT AS total_encounters, sum(k)::BIGINT AS total_readmissions_30d,
    sum(k) / sum(n) AS crude_rate, sum(weight) AS covered_weight, sum(weight * k / n) / sum(weight) AS adjusted_rate
FROM cells
GROUP BY medical_specialty
