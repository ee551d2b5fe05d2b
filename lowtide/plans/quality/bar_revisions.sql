WITH fetches AS (
  SELECT DISTINCT ticker, price_date, fetched_at,
         [if(isfinite(p), p, NULL) FOR p IN [price_close, price_high, price_low]] AS prices
  FROM price_bars),
steps AS (
  SELECT *, lag(prices) OVER (PARTITION BY ticker, price_date ORDER BY fetched_at) AS earlier FROM fetches)
SELECT ticker, price_date, count(*) AS fetches,
       count(*) FILTER (earlier IS NOT NULL AND prices IS DISTINCT FROM earlier) AS revisions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min(prices, fetched_at)[1] AS first_close, arg_max(prices, fetched_at)[1] AS last_close,
       max(abs(prices[1] - earlier[1])) AS largest_step
FROM steps GROUP BY ticker, price_date HAVING count(*) > 1
