-- uses: page_symbols
SELECT page_id, translate(symbol, '.abcdefghijklmnopqrstuvwxyz', '-ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker,
       url, fetched_at, count(*) AS listings
FROM (SELECT *, unnest(symbols) AS symbol FROM page_symbols WHERE reason IS NULL) GROUP BY ALL
