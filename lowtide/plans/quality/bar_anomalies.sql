-- uses: latest_bars
WITH bars AS (
  SELECT ticker, price_date, nullif(price_close, 'NaN') AS c, nullif(price_high, 'NaN') AS h,
         nullif(price_low, 'NaN') AS l
  FROM latest_bars),
sound AS (
  SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY price_date) AS earlier
  FROM bars WHERE isfinite(c) AND c > 0)
SELECT ticker, price_date, 'too_large' AS fault FROM bars WHERE c >= 1e14 OR h >= 1e14 OR l >= 1e14
UNION ALL SELECT ticker, price_date, 'not_positive' FROM bars WHERE c <= 0 OR h <= 0 OR l <= 0
UNION ALL SELECT ticker, price_date, 'high_below_low' FROM bars WHERE h < l
UNION ALL SELECT ticker, price_date, 'close_outside_range' FROM bars WHERE c > h OR c < l
UNION ALL SELECT ticker, price_date, 'jump' FROM sound WHERE greatest(c, earlier) > 1.5 * least(c, earlier)
