-- Display name of every directory player, first and last name joined by one space.
SELECT player_id, first_name || ' ' || last_name AS name, position, team, status
FROM player_directory
