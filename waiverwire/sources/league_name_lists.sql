-- Elements of each (league, kind)'s latest list, first 2,500 slots, nulls skipped.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_id, list_kind
                                     ORDER BY fetched_at DESC, list_id DESC) AS rn
        FROM league_lists
    ) t WHERE rn = 1
), slots AS (
    SELECT league_id, list_kind, owner_id, names,
           unnest(generate_series(1, least(len(names), 2500))) AS o
    FROM latest
    WHERE len(names) > 0
)
SELECT league_id, list_kind, owner_id, CAST(o AS INTEGER) AS ordinal, names[o] AS name
FROM slots
WHERE names[o] IS NOT NULL
