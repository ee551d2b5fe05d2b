-- uses: master_build
SELECT m.* REPLACE (coalesce(b.ticker_name, m.ticker_name) AS ticker_name),
       CASE WHEN b.ticker IS NULL THEN 'unlisted'
            WHEN b.ticker_name IS NOT NULL AND b.ticker_name IS DISTINCT FROM m.ticker_name THEN 'renamed'
            ELSE 'unchanged' END AS action
FROM stocks_master AS m LEFT JOIN master_build AS b ON m.ticker = b.ticker
UNION ALL
SELECT (SELECT coalesce(max(stock_id), 0) FROM stocks_master) + row_number() OVER (ORDER BY ticker),
       * EXCLUDE (stock_id), 'inserted'
FROM master_build ANTI JOIN stocks_master USING (ticker)
