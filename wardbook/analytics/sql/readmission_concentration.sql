WITH ranked AS (
    SELECT *, (1 + 100 * (row_number() OVER (ORDER BY total_encounters DESC, patient_id) - 1) // count(*) OVER ())::INT
        AS patient_percentile
    FROM @dim_patient
    WHERE patient_id IS NOT NULL
), groups AS (
    SELECT patient_percentile, count(*) AS total_patients, sum(total_encounters)::BIGINT AS total_encounters,
        sum(total_readmissions_30d)::BIGINT AS total_readmissions_30d
    FROM ranked
    GROUP BY ALL
)
SELECT *,
    (round(10000 * sum(total_encounters) OVER so_far / nullif(sum(total_encounters) OVER (), 0)) / 100)::DECIMAL(12, 2)
        AS cumulative_encounters_pct,
    (round(10000 * sum(total_readmissions_30d) OVER so_far
        / nullif(sum(total_readmissions_30d) OVER (), 0)) / 100)::DECIMAL(12, 2)
        AS cumulative_readmissions_pct
FROM groups
WINDOW so_far AS (ORDER BY patient_percentile)
