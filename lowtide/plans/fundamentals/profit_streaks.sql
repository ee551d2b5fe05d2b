WITH RECURSIVE years AS (
  SELECT stock_id, period_end, coalesce(net_income > 0, false) AS made_profit,
         row_number() OVER (PARTITION BY stock_id ORDER BY period_end) AS n
  FROM stock_income_data WHERE period_type = 'annual'),
walk AS (
  SELECT *, made_profit::BIGINT AS streak FROM years WHERE n = 1
  UNION ALL
  SELECT y.*, CASE WHEN NOT y.made_profit THEN 0 WHEN y.period_end - w.period_end > 380 THEN 1
                   ELSE w.streak + 1 END
  FROM walk AS w JOIN years AS y ON y.stock_id = w.stock_id AND y.n = w.n + 1)
SELECT stock_id, count(*) AS fiscal_years, count(*) FILTER (made_profit) AS profitable_years,
       max(streak) AS longest_streak, arg_max(streak, n) AS current_streak, max(period_end) AS last_period_end
FROM walk GROUP BY stock_id
