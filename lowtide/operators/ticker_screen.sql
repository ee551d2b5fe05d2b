-- The screen's figures for every landed ticker that passes it.
-- uses: ticker_signals, payload_periods
WITH joined AS (
  SELECT *, (net_income * 100)::HUGEINT AS n, nullif((revenue * 100)::HUGEINT, 0) AS r,
         TRY_CAST(sign(n) * sign(r) * ((abs(n) * 20000 + abs(r)) // (2 * abs(r))) AS DECIMAL(10, 0)) * 0.01
           AS margin
  FROM ticker_signals JOIN payload_periods USING (ticker)
  WHERE price_date = DATE '2026-04-20'
    AND is_latest AND period_type = 'annual' AND period_end = DATE '2025-12-31')
SELECT ticker, price_date, price_close, week_52_high, rsi, rsi_level, period_type, period_end,
       revenue, net_income, revenue / 1e9 AS revenue_billions, net_income / 1e9 AS net_income_billions,
       concat(margin, '%') AS net_margin, 'Profitable' AS profitability, dip, dip_pct, margin
FROM joined WHERE price_close > 5 AND coalesce(sign(n) * sign(r), 0) >= 0
