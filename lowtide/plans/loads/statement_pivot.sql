-- uses: payload_periods
WITH amounts AS (
  SELECT ticker, period_type, period_end,
         list_filter(items, lambda i: i.name = 'Total Revenue')[1].value AS revenue,
         list_filter(items, lambda i: i.name = 'Cost Of Revenue')[1].value AS cost_of_revenue,
         list_filter(items, lambda i: i.name = 'Gross Profit')[1].value AS gross_profit,
         list_filter(items, lambda i: i.name = 'Operating Income')[1].value AS operating_income,
         list_filter(items, lambda i: i.name = 'Net Income')[1].value AS net_income
  FROM payload_periods WHERE is_latest)
SELECT *, 100 * gross_profit / nullif(revenue, 0) AS gross_margin_pct,
       100 * operating_income / nullif(revenue, 0) AS operating_margin_pct,
       100 * net_income / nullif(revenue, 0) AS net_margin_pct
FROM amounts
