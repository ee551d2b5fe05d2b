SELECT stock_id, period_end,
       (revenue + lag(revenue, 1) OVER w + lag(revenue, 2) OVER w + lag(revenue, 3) OVER w)::DECIMAL(22, 2)
         AS ttm_revenue,
       (net_income + lag(net_income, 1) OVER w + lag(net_income, 2) OVER w + lag(net_income, 3) OVER w)
         ::DECIMAL(22, 2) AS ttm_net_income,
       100 * ttm_net_income / nullif(ttm_revenue, 0) AS ttm_margin_pct
FROM stock_income_data WHERE period_type = 'quarterly'
WINDOW w AS (PARTITION BY stock_id ORDER BY period_end)
QUALIFY period_end - lag(period_end, 3) OVER w BETWEEN 260 AND 290
