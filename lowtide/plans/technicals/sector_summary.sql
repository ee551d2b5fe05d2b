-- uses: stock_signals
WITH today AS (
  SELECT sector AS s, if(sp500_flag, 'member', 'other') AS i, rsi, if(week_52_high > 0, dip_pct, NULL) AS d
  FROM stock_signals WHERE price_date = DATE '2026-04-20' AND price_close IS NOT NULL)
SELECT ['sector_index', 'sector', 'index', 'total'][grouping(s, i) + 1] AS grain,
       coalesce(s, 'All') AS sector, coalesce(i, 'All') AS index_group, count(*) AS stocks,
       count(*) FILTER (rsi <= 30) AS oversold, avg(rsi) AS mean_rsi, median(d) AS median_dip_pct
FROM today GROUP BY CUBE (s, i) HAVING count(*) > 0
