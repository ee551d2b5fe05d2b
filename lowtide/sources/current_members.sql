-- The members on the newest usable page of each address.
-- uses: index_constituents
SELECT ticker, count(*) AS urls
FROM (SELECT * FROM index_constituents
      QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)
GROUP BY ticker
