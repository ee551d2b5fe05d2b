-- uses: stock_signals
SELECT price_date, sector,
       (row_number() OVER (PARTITION BY price_date, sector ORDER BY rsi, ticker))::INTEGER AS sector_rank,
       ticker, rsi, price_close
FROM stock_signals WHERE price_close > 5 AND rsi IS NOT NULL QUALIFY sector_rank <= 5
