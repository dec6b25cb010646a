WITH RECURSIVE labels AS (SELECT DISTINCT id, symbol, explorer FROM stored WHERE id IS NOT NULL),
links AS (
    SELECT own.id, peer.id AS peer_id FROM labels own JOIN labels peer USING (symbol)
    WHERE symbol <> ''
    UNION
    SELECT own.id, peer.id FROM labels own JOIN labels peer USING (explorer)
    WHERE explorer NOT IN ('', 'N/D')
),
reached(id, member) AS (
    SELECT id, id FROM labels
    UNION
    SELECT reached.id, peer_id FROM reached JOIN links ON links.id = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
