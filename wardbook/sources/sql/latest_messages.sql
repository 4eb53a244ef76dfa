-- The last issued message of each stay, withdrawals included.
SELECT * FROM encounter_feed
WHERE encounter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY sent_at DESC, message_id DESC) = 1
