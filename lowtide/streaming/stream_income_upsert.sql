-- uses: payload_periods
SELECT stock_id, period_type, period_end, revenue, net_income, fetched_at
FROM payload_periods JOIN stocks_master USING (ticker)
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY stock_id, period_type, period_end)
