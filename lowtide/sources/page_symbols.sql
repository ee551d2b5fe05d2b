-- Each page's symbols, and the reason why they do not count, if any.
WITH first_tables AS (
  SELECT *, regexp_extract(html, '(?is)<table(?:\s[^>]*)?>(.*?)</table\s*>', 1) AS body FROM index_pages),
grids AS (
  SELECT *, [[regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')
              FOR cell IN regexp_extract_all(line, '(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]\s*>', 1)]
             FOR line IN regexp_extract_all(body, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>', 1)] AS grid
  FROM first_tables),
picked AS (
  SELECT *, list_filter([line[list_position(grid[1], 'Symbol')] FOR line IN grid[2:]], lambda s: s <> '')
              AS symbols
  FROM grids)
SELECT page_id, url, fetched_at, symbols,
       CASE WHEN html IS NULL OR NOT regexp_matches(html, '(?i)<table(?:\s[^>]*)?>') THEN 'no_table'
            WHEN NOT regexp_matches(html, '(?is)<table(?:\s[^>]*)?>.*</table\s*>') THEN 'unclosed'
            WHEN regexp_matches(body, '(?i)<table[\s>]') THEN 'nested'
            WHEN regexp_matches(body, '(?i)<[^>]*\s(col|row)span\s*=') THEN 'spanning'
            WHEN list_position(grid[1], 'Symbol') IS NULL THEN 'no_symbol_header'
            WHEN len(symbols) = 0 THEN 'no_members' END AS reason
FROM picked
