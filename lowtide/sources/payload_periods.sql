-- The first entry for each period of each download, with its stored amounts.
-- uses: payload_entries
SELECT *,
       TRY_CAST(list_filter(items, lambda i: i.name = 'Total Revenue')[1].value AS DECIMAL(20, 2)) AS revenue,
       TRY_CAST(list_filter(items, lambda i: i.name = 'Net Income')[1].value AS DECIMAL(20, 2)) AS net_income
FROM payload_entries WHERE period_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at, period_type, period_end ORDER BY source_seq) = 1
