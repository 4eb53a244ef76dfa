-- Each distinct message that describes a stay.
SELECT DISTINCT * FROM encounter_feed WHERE change_type <> 'delete' AND encounter_id IS NOT NULL
