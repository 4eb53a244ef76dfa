SELECT encounter_id, age_bracket, age_midpoint, coalesce(age_group, 'Unknown') AS age_group
FROM @stg_encounters LEFT JOIN @age_brackets USING (age_bracket)
