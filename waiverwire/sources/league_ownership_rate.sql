-- Per directory player: leagues and rosters currently holding them, and the league share.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY league_id, roster_id
                   ORDER BY fetched_at DESC,
                            CASE WHEN players IS NULL THEN -1 ELSE len(players) END DESC,
                            owner_id DESC NULLS LAST) AS rn
        FROM league_rosters
    ) t WHERE rn = 1
), held AS (
    SELECT league_id, roster_id, unnest(players) AS player_id
    FROM cur
    WHERE len(players) > 0
), per AS (
    SELECT player_id, count(DISTINCT league_id) AS leagues,
           count(DISTINCT (league_id, roster_id)) AS rosters
    FROM held
    GROUP BY player_id
), total AS (
    SELECT count(DISTINCT league_id) AS n FROM cur
)
SELECT d.player_id,
       coalesce(p.leagues, 0) AS leagues,
       coalesce(p.rosters, 0) AS rosters,
       CASE WHEN t.n > 0 THEN coalesce(p.leagues, 0) / t.n ELSE 0.0 END AS share
FROM player_directory d
LEFT JOIN per p ON p.player_id = d.player_id
CROSS JOIN total t
