-- The price table's rows for every landed ticker.
-- uses: latest_bars
WITH storable AS (
  SELECT ticker, price_date,
         if(isfinite(price_close) AND abs(price_close) < 1e14, price_close, NULL) AS c,
         if(isfinite(price_high) AND abs(price_high) < 1e14, price_high, NULL) AS h,
         if(isfinite(price_low) AND abs(price_low) < 1e14, price_low, NULL) AS l
  FROM latest_bars WHERE price_date >= DATE '2023-01-01'),
moves AS (
  SELECT *, c - lag(c) OVER days AS change, pow(14 / 13, row_number() OVER days) AS weight
  FROM storable WINDOW days AS (PARTITION BY ticker ORDER BY price_date))
SELECT ticker, price_date,
       c::DECIMAL(18, 4) AS price_close, h::DECIMAL(18, 4) AS price_high, l::DECIMAL(18, 4) AS price_low,
       if(count(change) OVER days >= 14,
          100 * sum(greatest(change, 0) * weight) OVER days / nullif(sum(abs(change) * weight) OVER days, 0),
          NULL)::DECIMAL(6, 2) AS rsi,
       (max(h) OVER (days ROWS 251 PRECEDING))::DECIMAL(18, 4) AS week_52_high
FROM moves WINDOW days AS (PARTITION BY ticker ORDER BY price_date)
