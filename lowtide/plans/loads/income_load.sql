-- uses: payload_periods
SELECT row_number() OVER (ORDER BY stock_id, period_type, period_end) AS id,
       stock_id, period_type, period_end, revenue, net_income
FROM payload_periods JOIN stocks_master USING (ticker) WHERE is_latest
