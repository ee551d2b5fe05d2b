-- uses: stock_signals
WITH outcomes AS (
  SELECT horizon, rsi_level, pullback_category, price_close,
         lead(price_close, horizon) OVER (PARTITION BY stock_id, horizon ORDER BY price_date) AS later,
         100 * (later / price_close - 1) AS gain
  FROM stock_signals, (VALUES (5), (20), (60)) AS horizons(horizon))
SELECT horizon, rsi_level, pullback_category, count(*) AS cases,
       count(*) FILTER (later > price_close) AS winners,
       avg(gain) AS mean_return_pct, min(gain) AS worst_return_pct, max(gain) AS best_return_pct
FROM outcomes WHERE price_close > 5 AND later > 0 GROUP BY ALL
