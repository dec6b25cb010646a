WITH target AS (
    SELECT * EXCLUDE (_id) FROM stored WHERE id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY _id DESC) = 1
),
incoming AS (
    SELECT * EXCLUDE (message_id, element_no, received_at)
    FROM deliveries WHERE id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, timestamp
                               ORDER BY message_id DESC, element_no DESC) = 1
)
SELECT incoming.*,
       CASE WHEN target.id IS NULL THEN 'inserted'
            WHEN target IS NOT DISTINCT FROM incoming THEN 'unchanged'
            ELSE 'updated' END AS action
FROM incoming LEFT JOIN target ON target.id = incoming.id AND target.timestamp = incoming.timestamp
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN incoming USING (id, timestamp)
