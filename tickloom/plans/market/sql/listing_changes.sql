WITH listed AS (
    SELECT DISTINCT id, timestamp::DATE AS day,
           dense_rank() OVER (ORDER BY timestamp::DATE) AS day_no
    FROM stored WHERE id IS NOT NULL AND timestamp IS NOT NULL AND rank BETWEEN 1 AND 100
),
carried AS (SELECT id, day_no + 1 AS day_no FROM listed)
SELECT day, id,
       if(day = (SELECT min(day) FROM listed ever WHERE ever.id = own.id), 'new', 'returned')
           AS movement
FROM listed own ANTI JOIN carried USING (id, day_no) WHERE day_no > 1
UNION ALL
SELECT day, id, 'left'
FROM carried ANTI JOIN listed USING (id, day_no)
JOIN (SELECT DISTINCT day, day_no FROM listed) USING (day_no)
