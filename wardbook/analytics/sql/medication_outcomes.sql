WITH statuses AS (
    SELECT medication_name, dose_status, count(*) AS total_encounters,
        count(*) FILTER (readmitted = '<30') AS total_readmissions_30d
    FROM @drug_statuses
    WHERE encounter_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (round(10000 * total_encounters / nullif(sum(total_encounters) OVER drug, 0)) / 100)::DECIMAL(12, 2)
        AS share_of_encounters_pct,
    total_readmissions_30d / total_encounters
        / nullif(max(if(dose_status = 'No', total_readmissions_30d / total_encounters, NULL)) OVER drug, 0)
            AS relative_risk
FROM statuses
WINDOW drug AS (PARTITION BY medication_name)
