WITH used AS (
    SELECT left(source, -3) AS section, code, readmitted_30d_flag
    FROM @fct_encounter
    UNPIVOT INCLUDE NULLS (code FOR source IN (admission_type_id, discharge_disposition_id, admission_source_id))
)
SELECT coalesce(u.section, l.section) AS section, coalesce(u.code, l.code) AS code, l.code IS NOT NULL AS listed,
    description, count(readmitted_30d_flag) AS total_encounters,
    coalesce(sum(readmitted_30d_flag), 0)::BIGINT AS total_readmissions_30d,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct
FROM used u FULL JOIN @code_labels l ON u.section = l.section AND u.code = l.code
GROUP BY 1, 2, 3, 4
