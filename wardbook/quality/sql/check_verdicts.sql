SELECT model_name, count(*)::INT AS checks, count(*) FILTER (failures > 0)::INT AS failed_checks,
    sum(failures)::BIGINT AS failures, failed_checks = 0 AS passed
FROM @check_report
GROUP BY model_name
