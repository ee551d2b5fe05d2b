WITH RECURSIVE traits AS (
  SELECT stock_id, 'name ' || nullif(lower(trim(string_split(ticker_name, ' - ')[1], ' ')), '') AS trait
  FROM stocks_master
  UNION
  SELECT stock_id, concat_ws(' ', 'year', period_end, revenue, net_income)
  FROM stock_income_data SEMI JOIN stocks_master USING (stock_id)
  WHERE period_type = 'annual' AND revenue <> 0 AND net_income <> 0),
links AS (SELECT DISTINCT a.stock_id AS near, b.stock_id AS far FROM traits AS a JOIN traits AS b USING (trait)),
reach AS (
  SELECT stock_id, stock_id AS reached FROM stocks_master
  UNION
  SELECT stock_id, far FROM reach JOIN links ON reached = near)
SELECT stock_id, ticker, min(reached) AS group_id, count(*) AS group_size
FROM reach JOIN stocks_master USING (stock_id) GROUP BY stock_id, ticker
