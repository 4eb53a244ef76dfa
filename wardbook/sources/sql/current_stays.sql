-- The stays that the feed has not withdrawn, in their last issued state.
SELECT * FROM @latest_messages WHERE change_type <> 'delete'
