-- Each current roster's directory names in slot order (empty when none resolve).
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
    SELECT league_id, roster_id, players, unnest(generate_series(1, len(players))) AS slot
    FROM cur
    WHERE len(players) > 0
), named AS (
    SELECT s.league_id, s.roster_id, s.slot, d.first_name || ' ' || d.last_name AS name
    FROM slots s
    JOIN player_directory d ON d.player_id = s.players[s.slot]
), lists AS (
    SELECT league_id, roster_id, list(name ORDER BY slot) AS names
    FROM named
    GROUP BY league_id, roster_id
)
SELECT c.league_id, c.roster_id, c.owner_id,
       coalesce(l.names, CAST([] AS VARCHAR[])) AS names,
       CAST(coalesce(len(l.names), 0) AS INTEGER) AS players
FROM cur c
LEFT JOIN lists l ON l.league_id = c.league_id AND l.roster_id = c.roster_id
