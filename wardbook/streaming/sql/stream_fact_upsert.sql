SELECT f.*, message_id, hospital_id FROM @fct_encounter(current_stays) f JOIN @current_stays USING (encounter_id)
