-- uses: finite_bars
WITH marked AS (
  SELECT *, price_close = max(price_close) OVER (PARTITION BY ticker ORDER BY price_date) AS is_peak
  FROM finite_bars WHERE price_close > 0),
peaks AS (
  SELECT ticker, price_date AS peak_date, price_close AS peak_close,
         lead(price_date) OVER (PARTITION BY ticker ORDER BY price_date) AS recovery_date
  FROM marked WHERE is_peak)
SELECT b.ticker, peak_date, peak_close, first(price_date ORDER BY price_close, price_date) AS trough_date,
       min(price_close) AS trough_close, 100 * (peak_close - trough_close) / peak_close AS depth_pct,
       count(*) AS bars, recovery_date
FROM marked AS b ASOF JOIN peaks AS p ON b.ticker = p.ticker AND price_date >= peak_date
WHERE NOT is_peak GROUP BY b.ticker, peak_date, peak_close, recovery_date
