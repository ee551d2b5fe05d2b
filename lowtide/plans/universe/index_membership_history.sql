-- uses: index_constituents
WITH editions AS (
  SELECT max(page_id) AS page_id, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_fetched_at
  FROM index_constituents GROUP BY url, fetched_at WINDOW w AS (PARTITION BY url ORDER BY fetched_at)),
listed AS (
  SELECT *, n - row_number() OVER (PARTITION BY url, ticker ORDER BY n) AS run
  FROM index_constituents JOIN editions USING (page_id))
SELECT url, ticker, min(fetched_at) AS valid_from, arg_max_null(next_fetched_at, n) AS valid_to,
       count(*) AS pages
FROM listed GROUP BY url, ticker, run
