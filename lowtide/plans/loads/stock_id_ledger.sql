-- uses: purge_incomplete_stocks, master_build
SELECT stock_id, ticker, if(purged, 'retired', 'kept') AS status, NULL::BIGINT AS previous_id
FROM purge_incomplete_stocks
UNION ALL
SELECT (SELECT coalesce(max(stock_id), 0) FROM stocks_master) + row_number() OVER (ORDER BY ticker), ticker,
       if(previous_id IS NULL, 'new', 'relisted'), previous_id
FROM master_build
LEFT JOIN (SELECT ticker, max(stock_id) AS previous_id FROM purge_incomplete_stocks GROUP BY ticker) USING (ticker)
WHERE ticker NOT IN (SELECT ticker FROM purge_incomplete_stocks WHERE NOT purged)
