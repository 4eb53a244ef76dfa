WITH months AS (
    SELECT hospital_id, date_trunc('month', discharged_at)::DATE AS discharge_month, count(*) AS total_encounters,
        count(*) FILTER (readmitted = '<30') AS total_readmissions_30d
    FROM @current_stays
    WHERE hospital_id IS NOT NULL AND discharged_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (round(10000 * total_readmissions_30d / nullif(total_encounters, 0)) / 100)::DECIMAL(12, 2)
        AS readmission_rate_30d_pct,
    (sum(total_encounters) OVER last_year)::BIGINT AS trailing_encounters,
    (sum(total_readmissions_30d) OVER last_year)::BIGINT AS trailing_readmissions,
    (round(10000 * trailing_readmissions / nullif(trailing_encounters, 0)) / 100)::DECIMAL(12, 2) AS trailing_rate_pct
FROM months
WINDOW last_year AS (PARTITION BY hospital_id ORDER BY discharge_month RANGE INTERVAL 11 MONTHS PRECEDING)
