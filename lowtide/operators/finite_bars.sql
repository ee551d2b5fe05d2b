-- The last-fetched bars with NaN and infinite prices made null.
-- uses: latest_bars
SELECT ticker, price_date,
       if(isfinite(price_close), price_close, NULL) AS price_close,
       if(isfinite(price_high), price_high, NULL) AS price_high,
       if(isfinite(price_low), price_low, NULL) AS price_low
FROM latest_bars
