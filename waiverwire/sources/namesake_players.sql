-- Display names held by two or more player ids.
SELECT first_name || ' ' || last_name AS name,
       list_sort(list(player_id)) AS player_ids,
       count(*) AS players
FROM player_directory
GROUP BY 1
HAVING count(*) >= 2
