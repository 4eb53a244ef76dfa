SELECT * FROM @source_checks
UNION ALL SELECT * FROM @staging_checks
UNION ALL SELECT * FROM @mart_checks
