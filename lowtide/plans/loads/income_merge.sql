-- uses: income_load
SELECT coalesce(s.id, (SELECT coalesce(max(id), 0) FROM stock_income_data) + row_number() OVER new_rows) AS id,
       s.id AS old_id, stock_id, period_type, period_end,
       if(f.id IS NULL, s.revenue, f.revenue) AS revenue,
       if(f.id IS NULL, s.net_income, f.net_income) AS net_income,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN f.id IS NULL THEN 'kept'
            WHEN s.revenue IS DISTINCT FROM f.revenue OR s.net_income IS DISTINCT FROM f.net_income
            THEN 'updated' ELSE 'unchanged' END AS action
FROM stock_income_data AS s FULL JOIN income_load AS f USING (stock_id, period_type, period_end)
WINDOW new_rows AS (PARTITION BY s.id IS NULL ORDER BY stock_id, period_type, period_end)
