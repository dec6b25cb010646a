WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM pair_correlations WHERE correlation >= 0.95),
reached(id, member) AS (
    SELECT id, id FROM closes
    UNION
    SELECT reached.id, peer_id FROM reached JOIN links ON links.id = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
