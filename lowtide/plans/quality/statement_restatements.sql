-- uses: payload_periods
SELECT ticker, period_type, period_end, fetched_at, lag(fetched_at) OVER downloads AS previous_fetched_at,
       lag(revenue) OVER downloads AS old_revenue, revenue,
       lag(net_income) OVER downloads AS old_net_income, net_income
FROM payload_periods
WINDOW downloads AS (PARTITION BY ticker, period_type, period_end ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL
    AND (old_revenue IS DISTINCT FROM revenue OR old_net_income IS DISTINCT FROM net_income)
