-- Current roster of every (league_id, roster_id): the latest fetch; ties go to
-- the longer players list, then the greater owner_id (nulls lowest).
SELECT league_id, roster_id, owner_id, players, fetched_at
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY league_id, roster_id
               ORDER BY fetched_at DESC,
                        CASE WHEN players IS NULL THEN -1 ELSE len(players) END DESC,
                        owner_id DESC NULLS LAST
           ) AS rn
    FROM league_rosters
) t
WHERE rn = 1
