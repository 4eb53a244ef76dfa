WITH groups AS (
    SELECT race, gender, age_group, count(*) AS n, sum(readmitted_30d_flag)::BIGINT AS k, k / n AS p, 1.96::DOUBLE AS z
    FROM @fct_encounter
    GROUP BY race, gender, age_group
)
SELECT race, gender, age_group, n AS total_encounters, k AS total_readmissions_30d, p AS readmission_rate,
    if(k = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)) AS rate_low,
    if(k = n, 1, (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
        AS rate_high,
    sum(k) OVER peers / sum(n) OVER peers AS age_group_rate, p / nullif(age_group_rate, 0) AS rate_ratio
FROM groups
WINDOW peers AS (PARTITION BY age_group)
