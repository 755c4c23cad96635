-- One row per player id of every current roster that the directory knows.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY league_id, roster_id
                   ORDER BY fetched_at DESC,
                            CASE WHEN players IS NULL THEN -1 ELSE len(players) END DESC,
                            owner_id DESC NULLS LAST) AS rn
        FROM league_rosters
    ) t WHERE rn = 1
), slots AS (
    SELECT league_id, roster_id, owner_id, players, unnest(generate_series(1, len(players))) AS slot
    FROM cur
    WHERE len(players) > 0
)
SELECT s.league_id, s.roster_id, s.owner_id, CAST(s.slot AS INTEGER) AS slot,
       s.players[s.slot] AS player_id, d.first_name || ' ' || d.last_name AS name
FROM slots s
JOIN player_directory d ON d.player_id = s.players[s.slot]
