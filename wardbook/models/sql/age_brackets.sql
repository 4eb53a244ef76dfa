-- The ten known age brackets.
SELECT format('[{}-{})', youngest, youngest + 10) AS age_bracket, (youngest + 5)::INT AS age_midpoint,
    CASE WHEN youngest < 30 THEN 'Young' WHEN youngest < 60 THEN 'Middle' WHEN youngest < 80 THEN 'Senior'
        ELSE 'Elderly' END AS age_group
FROM range(0, 100, 10) AS decades (youngest)
