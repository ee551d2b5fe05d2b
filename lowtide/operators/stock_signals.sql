-- The price table with its labels and the master's columns.
-- uses: ticker_signals, stock_sectors
SELECT * FROM ticker_signals JOIN stock_sectors USING (ticker)
