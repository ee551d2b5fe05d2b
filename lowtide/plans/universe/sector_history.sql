WITH sectors AS (
  SELECT DISTINCT ticker, fetched_at, ticker_sector FROM company_profiles WHERE trim(ticker_sector, ' ') <> ''),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY ticker, ticker_sector ORDER BY fetched_at) AS run
  FROM sectors)
SELECT ticker, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticker ORDER BY min(fetched_at)) AS valid_to,
       ticker_sector, count(*) AS profiles
FROM marked GROUP BY ticker, ticker_sector, run
