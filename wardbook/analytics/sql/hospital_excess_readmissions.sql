WITH stays AS (
    SELECT hospital_id, readmitted_30d_flag,
        avg(readmitted_30d_flag) OVER (PARTITION BY primary_diagnosis_category, age_group, high_utilizer_flag)
            AS benchmark
    FROM @stream_fact_upsert
), totals AS (
    SELECT hospital_id, hospital_name, peer_group, count(benchmark) AS total_encounters,
        coalesce(sum(readmitted_30d_flag), 0)::BIGINT AS observed, coalesce(sum(benchmark), 0) AS expected
    FROM hospitals LEFT JOIN stays USING (hospital_id)
    GROUP BY ALL
)
SELECT *, observed / nullif(expected, 0) AS excess_ratio,
    sum(observed) OVER peers / nullif(sum(expected) OVER peers, 0) AS peer_ratio,
    observed > expected + 1e-6 AS above_benchmark
FROM totals
WINDOW peers AS (PARTITION BY peer_group)
