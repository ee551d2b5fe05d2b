-- The stored periods of master stocks, with their margin unrounded and rounded to two decimals.
-- uses: stock_sectors
SELECT *, (net_income * 100)::HUGEINT AS n, nullif((revenue * 100)::HUGEINT, 0) AS r, 100 * n / r AS margin,
       (sign(n) * sign(r) * ((abs(n) * 20000 + abs(r)) // (2 * abs(r))))::DECIMAL(26, 0) * 0.01 AS rounded
FROM stock_income_data JOIN stock_sectors USING (stock_id)
