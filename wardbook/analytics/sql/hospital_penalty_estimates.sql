WITH stays AS (
    SELECT hospital_id, primary_diagnosis_category AS category, readmitted_30d_flag,
        avg(readmitted_30d_flag) OVER (PARTITION BY category, age_group, high_utilizer_flag) AS benchmark
    FROM @stream_fact_upsert
), categories AS (
    SELECT hospital_id, hospital_name, peer_group, category, count(benchmark) AS stays,
        if(count(benchmark) >= 25, sum(readmitted_30d_flag) / nullif(sum(benchmark), 0), NULL) AS ratio
    FROM hospitals LEFT JOIN stays USING (hospital_id)
    GROUP BY hospital_id, hospital_name, peer_group, category
), compared AS (
    SELECT *, ratio - median(ratio) OVER (PARTITION BY peer_group, category) AS excess FROM categories
)
SELECT hospital_id, hospital_name, peer_group, sum(stays)::BIGINT AS total_encounters,
    count(ratio) AS measured_categories, count(*) FILTER (excess > 1e-6) AS penalized_categories,
    least(0.03, coalesce(sum(stays * excess) FILTER (excess > 1e-6) / sum(stays), 0)) AS payment_reduction
FROM compared
GROUP BY hospital_id, hospital_name, peer_group
