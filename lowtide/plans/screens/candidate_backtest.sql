-- uses: dashboard_export, finite_bars, announced_splits
WITH periods AS (
  SELECT max(price_date) AS start_date, lead(max(price_date)) OVER (ORDER BY max(price_date)) AS end_date
  FROM dashboard_export GROUP BY date_trunc('month', price_date) QUALIFY end_date IS NOT NULL),
priced AS (FROM dashboard_export JOIN periods ON price_date = start_date WHERE price_close > 5),
held AS (
  SELECT 'market' AS portfolio, stock_id, ticker, start_date, end_date FROM priced
  UNION ALL
  SELECT 'candidates', stock_id, ticker, start_date, end_date FROM priced
  WHERE price_close <= 0.8 * week_52_high::DECIMAL(30, 4) AND rsi <= 35 AND net_income > 0),
sold AS (
  SELECT portfolio, stock_id, start_date, max(price_date) AS last_date,
         arg_max(price_close, price_date) / arg_min(price_close, price_date) AS quoted_growth
  FROM held JOIN finite_bars USING (ticker)
  WHERE price_date BETWEEN start_date AND end_date AND price_close > 0 AND price_close < 1e14
  GROUP BY ALL),
positions AS (
  SELECT portfolio, start_date,
         quoted_growth * (SELECT coalesce(product(ratio), 1) FROM announced_splits s
                          WHERE s.stock_id = sold.stock_id AND effective_date > start_date
                            AND effective_date <= last_date) AS own_growth,
         NOT EXISTS (FROM held h WHERE (h.portfolio, h.stock_id, h.end_date)
                                     = (sold.portfolio, sold.stock_id, sold.start_date)) AS is_new
  FROM sold),
months AS (
  SELECT portfolio, start_date, end_date, count(own_growth) AS holdings, count(*) FILTER (is_new) AS bought,
         coalesce(avg(own_growth), 1) AS growth
  FROM (SELECT unnest(['candidates', 'market']) AS portfolio, * FROM periods)
  LEFT JOIN positions USING (portfolio, start_date) GROUP BY ALL)
SELECT *, greatest(max(equity) OVER (PARTITION BY portfolio ORDER BY start_date), 1) AS peak_equity
FROM (SELECT *, product(growth) OVER (PARTITION BY portfolio ORDER BY start_date) AS equity FROM months)
