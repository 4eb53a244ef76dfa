WITH pairs AS (
    SELECT medication_name, readmitted, dose_status IS DISTINCT FROM 'No' AS taken,
        lag(taken) OVER (PARTITION BY patient_nbr, medication_name ORDER BY encounter_id) AS taken_before
    FROM @drug_statuses(settled_rows)
)
SELECT medication_name,
    if(taken, if(taken_before, 'continued', 'started'), if(taken_before, 'stopped', 'never')) AS switch_kind,
    count(*) AS stay_pairs, count(*) FILTER (readmitted = '<30') AS total_readmissions_30d,
    (round(10000 * total_readmissions_30d / nullif(stay_pairs, 0)) / 100)::DECIMAL(12, 2) AS readmission_rate_30d_pct
FROM pairs
WHERE taken_before IS NOT NULL
GROUP BY 1, 2
