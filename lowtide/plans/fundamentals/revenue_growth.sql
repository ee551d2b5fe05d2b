SELECT c.stock_id, c.period_type, c.period_end, p.period_end AS prior_period_end,
       if(p.revenue > 0, 100 * (c.revenue - p.revenue) / p.revenue, NULL) AS revenue_growth_pct,
       c.net_income - p.net_income AS net_income_change
FROM stock_income_data AS c LEFT JOIN stock_income_data AS p
  ON p.stock_id = c.stock_id AND p.period_type = c.period_type
 AND c.period_end - p.period_end BETWEEN 350 AND 380
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.period_end DESC) = 1
