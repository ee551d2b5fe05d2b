-- The master's splits, by the last notice for each ticker and date.
SELECT stock_id, effective_date, ratio
FROM (FROM stock_splits QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY fetched_at DESC) = 1)
JOIN stocks_master USING (ticker)
WHERE ratio > 0 AND isfinite(ratio)
