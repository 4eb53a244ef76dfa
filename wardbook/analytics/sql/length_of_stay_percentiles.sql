WITH sorted AS (
    SELECT primary_diagnosis_category, age_group, count(*) AS n,
        list(length_of_stay_days ORDER BY length_of_stay_days) AS days
    FROM @fct_encounter
    WHERE length_of_stay_days IS NOT NULL
    GROUP BY ALL
), percentiles AS (
    SELECT *, days[(25 * n + 99) // 100] AS p25, days[(50 * n + 99) // 100] AS p50, days[(75 * n + 99) // 100] AS p75,
        days[(90 * n + 99) // 100] AS p90, days[(99 * n + 99) // 100] AS p99
    FROM sorted
)
SELECT primary_diagnosis_category, age_group, n AS total_encounters, p25, p50, p75, p90, p99,
    len([d FOR d IN days IF d > p75 + 1.5 * (p75::BIGINT - p25)]) AS outlier_encounters
FROM percentiles
