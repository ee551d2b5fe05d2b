-- uses: page_symbols
SELECT page_id, url, fetched_at, reason FROM page_symbols WHERE reason IS NOT NULL
