-- uses: price_load, price_panel_load
WITH amended AS (
  SELECT * FROM (FROM price_panel_load UNION ALL BY NAME FROM price_bars)
  QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date ORDER BY panel_id IS NULL, fetched_at DESC, panel_id DESC) = 1),
storable AS (
  SELECT stock_id, price_date,
         if(isfinite(price_close) AND abs(price_close) < 1e14, price_close, NULL) AS c,
         if(isfinite(price_high) AND abs(price_high) < 1e14, price_high, NULL) AS h,
         if(isfinite(price_low) AND abs(price_low) < 1e14, price_low, NULL) AS l
  FROM amended JOIN stocks_master USING (ticker) WHERE price_date >= DATE '2023-01-01'),
moves AS (
  SELECT *, c - lag(c) OVER days AS change, pow(14 / 13, row_number() OVER days) AS weight
  FROM storable WINDOW days AS (PARTITION BY stock_id ORDER BY price_date)),
merged AS (
  SELECT stock_id, price_date,
         c::DECIMAL(18, 4) AS price_close, h::DECIMAL(18, 4) AS price_high, l::DECIMAL(18, 4) AS price_low,
         if(count(change) OVER days >= 14,
            100 * sum(greatest(change, 0) * weight) OVER days / nullif(sum(abs(change) * weight) OVER days, 0),
            NULL)::DECIMAL(6, 2) AS rsi,
         (max(h) OVER (days ROWS 251 PRECEDING))::DECIMAL(18, 4) AS week_52_high
  FROM moves WINDOW days AS (PARTITION BY stock_id ORDER BY price_date))
SELECT m.*, CASE WHEN p.stock_id IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM p THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM merged AS m LEFT JOIN price_load AS p ON m.stock_id = p.stock_id AND m.price_date = p.price_date
