-- Every ticker's price rows with their RSI band and pullback.
-- uses: ticker_prices
SELECT *,
       CASE WHEN rsi <= 20 THEN 'Extremely Oversold' WHEN rsi <= 30 THEN 'Oversold'
            WHEN rsi <= 70 THEN 'Neutral' WHEN rsi <= 80 THEN 'Overbrought'
            WHEN rsi <= 100 THEN 'Extremely Overbrought' ELSE 'Unknown' END AS rsi_level,
       (price_close::DECIMAL(30, 4) - week_52_high)::DECIMAL(19, 4) AS dip,
       100 * dip::DOUBLE / nullif(week_52_high, 0) AS dip_pct,
       -100 * (dip * 10000)::HUGEINT // nullif((week_52_high::DECIMAL(30, 4) * 10000)::HUGEINT, 0) AS depth,
       CASE WHEN depth < 5 THEN 'Near High' WHEN depth < 10 THEN 'Mild' WHEN depth < 20 THEN 'Moderate'
            WHEN depth < 40 THEN 'Deep' WHEN depth >= 40 THEN 'Severe' ELSE 'Unknown' END AS pullback_category
FROM ticker_prices
