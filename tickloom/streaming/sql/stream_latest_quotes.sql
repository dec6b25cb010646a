SELECT * EXCLUDE (message_id, element_no, received_at)
FROM deliveries WHERE id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY timestamp DESC, message_id DESC, element_no DESC)
