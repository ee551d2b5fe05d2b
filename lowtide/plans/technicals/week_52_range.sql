-- uses: finite_bars
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS n
  FROM finite_bars WHERE price_date >= DATE '2023-01-01'),
framed AS (
  SELECT *, min(price_low) OVER frame AS low,
         max(if(price_high IS NULL, NULL, {'high': price_high, 'day': price_date, 'n': n})) OVER frame AS peak
  FROM numbered WINDOW frame AS (PARTITION BY ticker ORDER BY price_date ROWS 251 PRECEDING))
SELECT ticker, price_date, peak.high AS week_52_high, low AS week_52_low, peak.day AS high_date,
       (n - peak.n)::INTEGER AS bars_since_high,
       (price_close - low) / nullif(peak.high - low, 0) AS range_position
FROM framed
