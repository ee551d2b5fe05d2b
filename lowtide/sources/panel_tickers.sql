-- The tickers in the header of each panel that did not fail.
-- uses: panel_grids
SELECT DISTINCT panel_id, fetched_at, regexp_extract(heading, '(?s)^(.*)__', 1) AS ticker
FROM (SELECT panel_id, fetched_at, unnest(grid[1]) AS heading FROM panel_grids WHERE is_delivered)
WHERE contains(heading, '__')
