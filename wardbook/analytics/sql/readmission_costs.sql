WITH paid AS (
    SELECT encounter_id, sum(amount_cents) AS total FROM (SELECT DISTINCT * FROM stay_payments) GROUP BY ALL
), stays AS (
    SELECT encounter_id, patient_nbr, s.hospital_id, primary_diagnosis_category, admitted_at, discharged_at,
        greatest(coalesce(total, 0), 0) AS cents
    FROM @current_stays s JOIN @stream_fact_upsert USING (encounter_id) LEFT JOIN paid USING (encounter_id)
    WHERE patient_nbr IS NOT NULL AND admitted_at <= discharged_at
), returns AS (
    SELECT a.encounter_id, b.cents, a.hospital_id <> b.hospital_id AS elsewhere
    FROM stays a JOIN stays b ON a.patient_nbr = b.patient_nbr
        AND a.discharged_at < b.admitted_at AND b.admitted_at <= a.discharged_at + INTERVAL 720 HOURS
    QUALIFY row_number() OVER (PARTITION BY b.encounter_id ORDER BY a.discharged_at DESC, a.encounter_id DESC) = 1
), charged AS (
    SELECT encounter_id, count(*) AS returns, sum(cents) AS return_cents, sum(cents) FILTER (elsewhere) AS away_cents
    FROM returns
    GROUP BY ALL
)
SELECT hospital_id, primary_diagnosis_category, count(*) AS total_encounters, sum(cents)::BIGINT AS payments_cents,
    coalesce(sum(returns), 0)::BIGINT AS readmissions, coalesce(sum(return_cents), 0)::BIGINT AS readmission_cents,
    coalesce(sum(away_cents), 0)::BIGINT AS elsewhere_cents
FROM stays LEFT JOIN charged USING (encounter_id)
GROUP BY ALL
