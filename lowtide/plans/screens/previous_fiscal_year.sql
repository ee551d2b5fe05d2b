-- uses: income_load
SELECT stock_id, ticker, period_end, revenue, net_income,
       (DATE '2026-04-20' - period_end)::INTEGER AS age_days, net_income > 0 AS made_profit
FROM income_load JOIN stocks_master USING (stock_id)
WHERE period_type = 'annual' AND period_end <= DATE '2026-04-20'
QUALIFY period_end = max(period_end) OVER (PARTITION BY stock_id)
