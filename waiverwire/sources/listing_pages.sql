-- Listing flags of market pages, read from the URL's query string.
WITH q AS (
    SELECT page_id, crawl_id, url,
           CASE WHEN strpos(url, '?') > 0 THEN regexp_extract(url, '\?([^?]*)$', 1) ELSE '' END AS query
    FROM landed_pages
    WHERE strpos(url, '/values/') > 0
), p AS (
    SELECT *, string_split(query, '&') AS params,
           list_filter(string_split(query, '&'), lambda x: starts_with(x, 'filters=')) AS filters,
           regexp_extract(query, '(?:^|&)page=([0-9]+)', 1) AS page_text
    FROM q
), f AS (
    SELECT page_id, crawl_id,
           CASE WHEN page_text <> '' THEN TRY_CAST(page_text AS INTEGER) END AS page_no,
           NOT list_contains(params, 'format=1') AS superflex,
           coalesce(CASE WHEN len(filters) > 0
                         THEN list_contains(string_split(regexp_extract(filters[1], '([^=]*)$', 1), '|'), 'RDP')
                    END, false) AS includes_picks,
           strpos(url, '/values/rookies') > 0 AS rookies
    FROM p
)
SELECT *, (NOT rookies AND NOT superflex AND includes_picks AND coalesce(page_no BETWEEN 0 AND 9, false)) AS selected
FROM f
