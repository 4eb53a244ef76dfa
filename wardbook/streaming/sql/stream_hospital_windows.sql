SELECT hospital_id, date_trunc('week', discharged_at)::DATE - days_back AS period_start,
    count(DISTINCT encounter_id) AS reported_encounters,
    count(DISTINCT encounter_id) FILTER (readmitted = '<30') AS reported_readmissions
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM @stay_reports)
WHERE hospital_id IS NOT NULL AND discharged_at IS NOT NULL
GROUP BY ALL
