-- Each listed league's latest live roster list, else its latest hand-kept list.
WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY league_id
                   ORDER BY (list_kind = 'live_roster') DESC, fetched_at DESC, list_id DESC) AS rn
        FROM league_lists
        WHERE list_kind IN ('live_roster', 'manual_roster')
    ) t WHERE rn = 1
), slots AS (
    SELECT league_id, list_kind, owner_id, names, unnest(generate_series(1, len(names))) AS o
    FROM chosen
    WHERE len(names) > 0
)
SELECT league_id,
       CASE WHEN list_kind = 'live_roster' THEN 'live' ELSE 'manual' END AS source,
       owner_id, CAST(o AS INTEGER) AS ordinal, names[o] AS name
FROM slots
WHERE names[o] IS NOT NULL
