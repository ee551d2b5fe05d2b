-- uses: panel_tickers
WITH lines AS (
  SELECT panel_id, grid[1] AS header, unnest(grid) AS cells, generate_subscripts(grid, 1) AS line_no
  FROM panel_grids),
days AS (
  SELECT *, TRY_CAST(cells[1] AS DATE) AS price_date FROM lines
  WHERE regexp_full_match(cells[1], '\d{4}-\d{2}-\d{2}') AND price_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY panel_id, price_date ORDER BY line_no DESC) = 1),
numbers AS (
  SELECT panel_id, ticker, price_date, fetched_at,
         TRY_CAST(cells[list_position(header, ticker || '__Close')] AS DOUBLE) AS c,
         TRY_CAST(cells[list_position(header, ticker || '__High')] AS DOUBLE) AS h,
         TRY_CAST(cells[list_position(header, ticker || '__Low')] AS DOUBLE) AS l
  FROM days JOIN panel_tickers USING (panel_id))
SELECT panel_id, ticker, price_date, if(isfinite(c), c, NULL) AS price_close,
       if(isfinite(h), h, NULL) AS price_high, if(isfinite(l), l, NULL) AS price_low, fetched_at
FROM numbers
