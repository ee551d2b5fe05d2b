-- uses: dashboard_export
WITH judged AS (
  SELECT *, (net_income * 100)::HUGEINT AS n, nullif((revenue * 100)::HUGEINT, 0) AS r,
         TRY_CAST(sign(n) * sign(r) * ((abs(n) * 20000 + abs(r)) // (2 * abs(r))) AS DECIMAL(10, 0)) * 0.01
           AS margin
  FROM dashboard_export)
SELECT price_date, stock_id, ticker, price_close, rsi, period_end, margin::DECIMAL(10, 2) AS net_margin_pct,
       row_number() OVER (PARTITION BY price_date ORDER BY rsi NULLS FIRST, margin NULLS FIRST, ticker)
         AS screen_rank
FROM judged WHERE period_end IS NOT NULL AND price_close > 5 AND coalesce(sign(n) * sign(r), 0) >= 0
