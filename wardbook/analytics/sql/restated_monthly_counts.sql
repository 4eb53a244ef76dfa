WITH months AS (SELECT DISTINCT date_trunc('month', discharged_at)::DATE AS discharge_month FROM encounter_feed),
at_closing AS (
    SELECT discharge_month, change_type, discharged_at, readmitted
    FROM months JOIN encounter_feed ON sent_at < discharge_month + INTERVAL 2 MONTHS
    WHERE encounter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY discharge_month, encounter_id ORDER BY sent_at DESC, message_id DESC) = 1
), counted AS (
    SELECT discharge_month, readmitted, true AS is_first
    FROM at_closing
    WHERE change_type <> 'delete' AND date_trunc('month', discharged_at) = discharge_month
    UNION ALL
    SELECT date_trunc('month', discharged_at)::DATE, readmitted, false
        FROM @current_stays WHERE discharged_at IS NOT NULL
)
SELECT discharge_month, count(*) FILTER (is_first) AS first_encounters,
    count(*) FILTER (is_first AND readmitted = '<30') AS first_readmissions,
    count(*) FILTER (NOT is_first) AS final_encounters,
    count(*) FILTER (NOT is_first AND readmitted = '<30') AS final_readmissions
FROM counted
GROUP BY discharge_month
