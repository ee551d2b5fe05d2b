-- The last-fetched bar of each ticker and day.
SELECT * FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY fetched_at DESC) = 1
