-- uses: stock_signals
SELECT stock_id, price_date, sector, dip_pct, count(*) OVER same_day AS peers,
       median(dip_pct) OVER same_day AS sector_dip_pct
FROM stock_signals WHERE price_close IS NOT NULL AND week_52_high > 0
WINDOW same_day AS (PARTITION BY price_date, sector)
