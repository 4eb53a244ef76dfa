WITH stays AS (SELECT * FROM @current_stays WHERE patient_nbr IS NOT NULL AND admitted_at <= discharged_at),
followed AS (
    SELECT s.encounter_id, s.discharged_at, later.admitted_at AS returned_at,
        coalesce(later.admitted_at, (SELECT max(admitted_at) FROM stays)) AS followed_until
    FROM stays s ASOF LEFT JOIN stays later ON s.patient_nbr = later.patient_nbr AND s.discharged_at < later.admitted_at
    WHERE coalesce(s.discharge_disposition_id, 0) NOT IN (11, 13, 14, 19, 20, 21)
        AND s.discharged_at <= (SELECT max(admitted_at) FROM stays)
), per_day AS (
    SELECT primary_diagnosis_category,
        (epoch_us(followed_until) - epoch_us(discharged_at)) // 86400000000 AS days_since_discharge,
        count(returned_at) AS readmitted, count(*) - count(returned_at) AS censored
    FROM followed JOIN @stream_fact_upsert USING (encounter_id)
    GROUP BY ALL
), risk_sets AS (
    SELECT *, (sum(readmitted + censored) OVER (
        PARTITION BY primary_diagnosis_category ORDER BY days_since_discharge DESC))::BIGINT AS at_risk
    FROM per_day
)
SELECT *, 1 - product(1 - readmitted / at_risk) OVER (
    PARTITION BY primary_diagnosis_category ORDER BY days_since_discharge) AS share_readmitted
FROM risk_sets
