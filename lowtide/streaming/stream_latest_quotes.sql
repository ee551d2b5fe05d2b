SELECT ticker, price_date, price_close, if(isfinite(price_high), price_high, NULL) AS price_high,
       if(isfinite(price_low), price_low, NULL) AS price_low, fetched_at
FROM price_bars WHERE isfinite(price_close)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price_date DESC, fetched_at DESC) = 1
