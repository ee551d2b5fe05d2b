-- uses: stored_margins
SELECT id, ticker, period_type, period_end, revenue / 1e9 AS revenue_billions,
       net_income / 1e9 AS net_income_billions, concat(TRY_CAST(rounded AS DECIMAL(10, 2)), '%') AS net_margin,
       if(margin < 0, 'Not Profitable', 'Profitable') AS profitability
FROM stored_margins
