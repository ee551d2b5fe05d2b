-- uses: stock_signals
SELECT stock_id, price_date, dip, dip_pct, pullback_category FROM stock_signals
