-- All oversold rows that share their next overbought row belong to one trip.
-- uses: price_load
WITH priced AS (
  SELECT *, min(if(rsi > 70, price_date, NULL)) OVER (PARTITION BY stock_id ORDER BY price_date DESC)
              AS exit_date
  FROM price_load WHERE price_close > 0),
on_trips AS (
  SELECT * FROM priced QUALIFY bool_or(rsi <= 30) OVER (PARTITION BY stock_id, exit_date ORDER BY price_date))
SELECT stock_id, min(price_date) AS entry_date, arg_min(price_close, price_date) AS entry_close, exit_date,
       max(price_close) FILTER (price_date = exit_date) AS exit_close,
       100 * (exit_close / entry_close - 1) AS return_pct, min(price_close) AS lowest_close
FROM on_trips GROUP BY stock_id, exit_date
