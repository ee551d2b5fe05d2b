WITH years AS (
  SELECT y.stock_id, y.period_end, count(q.id) AS quarters,
         y.revenue - sum(q.revenue) AS revenue_left, y.net_income - sum(q.net_income) AS net_income_left,
         quarters = 4 AND count(q.revenue + q.net_income + y.revenue + y.net_income) = 4 AS is_complete
  FROM stock_income_data AS y LEFT JOIN stock_income_data AS q
    ON q.stock_id = y.stock_id AND q.period_type = 'quarterly' AND y.period_end - q.period_end BETWEEN 0 AND 349
  WHERE y.period_type = 'annual' GROUP BY y.stock_id, y.period_end, y.revenue, y.net_income)
SELECT stock_id, period_end, quarters,
       if(is_complete, revenue_left, NULL)::DECIMAL(22, 2) AS revenue_gap,
       if(is_complete, net_income_left, NULL)::DECIMAL(22, 2) AS net_income_gap,
       CASE WHEN NOT is_complete THEN 'incomplete' WHEN revenue_gap = 0 AND net_income_gap = 0 THEN 'match'
            ELSE 'mismatch' END AS status
FROM years
