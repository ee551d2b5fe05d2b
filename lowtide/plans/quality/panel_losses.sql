-- uses: panel_tickers
SELECT DISTINCT panel_id, ticker, if(is_delivered, 'ticker_absent', 'batch_failed') AS reason,
       EXISTS (FROM panel_tickers AS d WHERE d.ticker = asked.ticker AND d.fetched_at > asked.fetched_at)
         AS recovered
FROM (SELECT panel_id, fetched_at, is_delivered, unnest(requested) AS ticker FROM panel_grids) AS asked
ANTI JOIN panel_tickers USING (panel_id, ticker)
WHERE ticker IS NOT NULL
