-- uses: dashboard_export
WITH judged AS (
  SELECT *, coalesce(price_close > 5 AND price_close <= 0.8 * week_52_high::DECIMAL(30, 4)
                     AND rsi <= 35 AND net_income > 0, false) AS is_candidate
  FROM dashboard_export)
SELECT stock_id, price_date, ticker, if(is_candidate, 'entered', 'left') AS change, price_close, rsi
FROM judged
QUALIFY is_candidate <> lag(is_candidate, 1, false) OVER (PARTITION BY stock_id ORDER BY price_date)
