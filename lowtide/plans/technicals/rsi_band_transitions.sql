-- uses: stock_signals
WITH steps AS (
  SELECT stock_id, lag(rsi_level) OVER (PARTITION BY stock_id ORDER BY price_date) AS from_level,
         rsi_level AS to_level
  FROM stock_signals)
SELECT from_level, to_level, count(*) AS moves, count(DISTINCT stock_id) AS stocks,
       count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share
FROM steps WHERE from_level IS NOT NULL GROUP BY from_level, to_level
