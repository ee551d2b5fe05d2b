-- Each distinct panel as a list of lines of cells.
SELECT DISTINCT panel_id, fetched_at, requested,
       [string_split(line, ',') FOR line IN regexp_split_to_array(body, '\r?\n')] AS grid,
       coalesce(grid[1][1] = 'Date', false) AS is_delivered
FROM price_panels
